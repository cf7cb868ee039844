-- uses: median_blend
WITH moves AS (
    SELECT *, (observed_rate - week_ago_rate)::DECIMAL(10, 2) AS rate_change
    FROM median_blend
    JOIN (
        SELECT property_code, duration_band, rate_date + 7 AS rate_date,
               observed_rate AS week_ago_rate
        FROM median_blend
    ) USING (property_code, duration_band, rate_date)
)
SELECT rate_date, duration_band,
       row_number() OVER (
           PARTITION BY rate_date, duration_band ORDER BY abs(rate_change) DESC, property_code
       )::INTEGER AS mover_rank,
       property_code, observed_rate, week_ago_rate, rate_change
FROM moves
WHERE rate_change <> 0
QUALIFY mover_rank <= 10
