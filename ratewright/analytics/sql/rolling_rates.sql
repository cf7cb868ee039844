-- uses: fct_daily_rates
SELECT date_key, property_code, duration_band,
       avg(filled_rate) OVER (by_date ROWS 6 PRECEDING)::DOUBLE AS mean_7d,
       avg(filled_rate) OVER (by_date ROWS 27 PRECEDING)::DOUBLE AS mean_28d,
       min(filled_rate) OVER (by_date ROWS 27 PRECEDING) AS low_28d,
       max(filled_rate) OVER (by_date ROWS 27 PRECEDING) AS high_28d,
       count(observed_rate) OVER (by_date ROWS 27 PRECEDING) AS observed_28d,
       lag(filled_rate, 7) OVER by_date AS week_ago_rate
FROM fct_daily_rates
WINDOW by_date AS (PARTITION BY property_code, duration_band ORDER BY date_key)
