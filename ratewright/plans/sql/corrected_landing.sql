-- Landing with the corrections to its own dates applied.
-- uses: last_rows_per_feed
WITH past AS (
    SELECT vendor_code, property_code, rate_date, duration_band, rate_usd
    FROM last_rows_per_feed
    WHERE source_file = 'feed_corrections'
        AND rate_date <= (SELECT max(rate_date) FROM rate_observations)
)
SELECT * FROM past
UNION ALL BY NAME
SELECT * FROM rate_observations
ANTI JOIN past USING (vendor_code, property_code, rate_date, duration_band)
