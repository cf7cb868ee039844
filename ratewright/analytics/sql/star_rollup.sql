-- uses: fct_daily_rates, listings
SELECT depth, CASE WHEN depth >= 1 THEN date_key // 100 END AS year_month_key,
       CASE WHEN depth >= 2 THEN duration_band END AS duration_band,
       CASE WHEN depth >= 3 THEN market_code END AS market_code,
       CASE WHEN depth >= 4 THEN size_tier END AS size_tier,
       count(*) AS fact_rows, count(*) FILTER (is_gap_filled) AS gap_filled_rows,
       count(DISTINCT property_code) AS properties, avg(filled_rate)::DOUBLE AS mean_rate
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM fct_daily_rates)
LEFT JOIN listings USING (property_code)
GROUP BY 1, 2, 3, 4, 5
