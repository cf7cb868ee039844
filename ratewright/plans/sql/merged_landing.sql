-- Landing with each misspelt code replaced by the one listed code that it can mean.
WITH cleaned AS (
    SELECT property_code, translate(property_code, 'abcdefghijklmnopqrstuvwxyz -',
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS clean
    FROM (SELECT property_code FROM property_list UNION SELECT property_code FROM rate_observations)
),
aliases AS (
    SELECT unlisted.property_code, min(listed.property_code) AS listed_code
    FROM (FROM cleaned ANTI JOIN property_list USING (property_code)) AS unlisted
    JOIN (FROM cleaned SEMI JOIN property_list USING (property_code)) AS listed USING (clean)
    GROUP BY unlisted.property_code
    HAVING count(*) = 1
),
renamed AS (
    SELECT * EXCLUDE (property_code), property_code AS former,
           coalesce(listed_code, property_code) AS code
    FROM rate_observations
    LEFT JOIN aliases USING (property_code)
)
SELECT vendor_code, code AS property_code, rate_date, duration_band, rate_usd, loaded_at
FROM renamed
QUALIFY 1 = row_number() OVER (PARTITION BY vendor_code, code, rate_date, duration_band
                               ORDER BY loaded_at DESC, listed_code IS NOT NULL, former)
