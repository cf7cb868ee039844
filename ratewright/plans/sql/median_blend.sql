SELECT property_code, duration_band, rate_date,
       (floor(median((rate_usd * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(9, 2) AS observed_rate,
       count(DISTINCT vendor_code) AS vendor_count
FROM rate_observations
GROUP BY property_code, duration_band, rate_date
