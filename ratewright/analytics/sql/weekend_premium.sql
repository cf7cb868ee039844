-- uses: median_blend
SELECT property_code, duration_band,
       count(*) FILTER (isodow(rate_date) >= 6) AS weekend_days,
       count(*) FILTER (isodow(rate_date) < 6) AS weekday_days,
       median(observed_rate::DECIMAL(10, 3)) FILTER (isodow(rate_date) >= 6) AS weekend_rate,
       median(observed_rate::DECIMAL(10, 3)) FILTER (isodow(rate_date) < 6) AS weekday_rate,
       weekend_rate::DOUBLE / nullif(weekday_rate, 0) AS premium_ratio
FROM median_blend
GROUP BY property_code, duration_band
