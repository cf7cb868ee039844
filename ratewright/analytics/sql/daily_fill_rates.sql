-- uses: daily_rates_filled
SELECT rate_date, duration_band, count(*) AS series,
       count(*) FILTER (is_gap_filled) AS filled_series,
       count(*) FILTER (days_since_observation > 7) AS stale_series,
       filled_series / series AS filled_share, avg(days_since_observation) AS mean_age
FROM daily_rates_filled
GROUP BY rate_date, duration_band
