-- uses: date_spine, median_blend
WITH vendor_days AS (
    SELECT vendor_code, unnest((SELECT list(rate_date) FROM date_spine)) AS rate_date
    FROM (SELECT DISTINCT vendor_code FROM rate_observations)
),
offers AS (FROM rate_observations JOIN median_blend
    USING (property_code, duration_band, rate_date)),
days AS (SELECT rate_date, count(*) AS all_cells FROM median_blend GROUP BY rate_date)
SELECT vendor_code, rate_date, count(property_code) AS cells,
       count(DISTINCT property_code) AS properties,
       count(*) FILTER (vendor_count = 1) AS sole_cells, cells / max(all_cells) AS coverage
FROM vendor_days
LEFT JOIN offers USING (vendor_code, rate_date)
LEFT JOIN days USING (rate_date)
GROUP BY vendor_code, rate_date
