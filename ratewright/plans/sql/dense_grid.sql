-- uses: date_spine, median_blend
WITH cells AS (
    SELECT property_code, duration_band,
           unnest((SELECT list(rate_date) FROM date_spine)) AS rate_date
    FROM (SELECT DISTINCT property_code, duration_band FROM rate_observations)
)
SELECT cells.*, observed_rate, coalesce(vendor_count, 0) AS vendor_count
FROM cells
LEFT JOIN median_blend USING (property_code, duration_band, rate_date)
