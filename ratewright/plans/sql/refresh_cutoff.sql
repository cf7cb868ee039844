-- The first date key that a refresh rewrites once the fact of this landing table is stored.
SELECT replace((coalesce(max(rate_date), DATE '1900-01-01') - 7)::VARCHAR, '-', '')::INTEGER
    AS date_key
FROM rate_observations
