-- uses: daily_rates_filled, median_blend
WITH gaps AS (
    SELECT property_code, duration_band, min(rate_date) AS gap_start, max(rate_date) AS gap_end,
           count(*) AS gap_days, min(filled_rate) AS carried_rate
    FROM daily_rates_filled
    WHERE is_gap_filled
    GROUP BY property_code, duration_band, rate_date - days_since_observation::INTEGER
)
SELECT gaps.*, resumed.observed_rate AS next_rate
FROM gaps
LEFT JOIN (SELECT *, rate_date - 1 AS gap_end FROM median_blend) AS resumed
    USING (property_code, duration_band, gap_end)
