SELECT a.vendor_code AS vendor_a, b.vendor_code AS vendor_b, count(*) AS shared_cells,
       count(*) FILTER (a.rate_usd > b.rate_usd) AS a_higher,
       count(*) FILTER (b.rate_usd > a.rate_usd) AS b_higher,
       avg(abs(a.rate_usd - b.rate_usd)::DOUBLE) AS mean_gap,
       median(abs(a.rate_usd - b.rate_usd)::DOUBLE) AS median_gap
FROM rate_observations AS a
JOIN rate_observations AS b USING (property_code, duration_band, rate_date)
WHERE a.vendor_code < b.vendor_code
GROUP BY vendor_a, vendor_b
