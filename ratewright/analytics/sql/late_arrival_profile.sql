SELECT DISTINCT vendor_code, lag_days,
       count(*) OVER (PARTITION BY vendor_code, lag_days) AS row_count,
       cume_dist() OVER (PARTITION BY vendor_code ORDER BY lag_days) AS cumulative_share,
       lag_days > 7 AS beyond_lookback
FROM (SELECT vendor_code, loaded_at::DATE - rate_date AS lag_days FROM rate_observations)
