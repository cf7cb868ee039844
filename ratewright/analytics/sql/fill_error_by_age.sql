-- uses: median_blend
WITH steps AS (
    SELECT duration_band, rate_date - lag(rate_date) OVER by_date AS age_days,
           abs(observed_rate - lag(observed_rate) OVER by_date)::DOUBLE AS miss
    FROM median_blend
    WINDOW by_date AS (PARTITION BY property_code, duration_band ORDER BY rate_date)
)
SELECT duration_band, age_days, count(*) AS pair_count, avg(miss) AS mean_error,
       median(miss) AS median_error
FROM steps
WHERE age_days IS NOT NULL
GROUP BY duration_band, age_days
