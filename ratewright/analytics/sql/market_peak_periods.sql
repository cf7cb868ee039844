-- uses: market_daily_rates
WITH levelled AS (
    SELECT *, (
        floor(median((median_rate * 100)::BIGINT)
            OVER (PARTITION BY market_code, duration_band))::BIGINT
        * 0.01
    )::DECIMAL(9, 2) AS usual_rate
    FROM market_daily_rates
),
peaks AS (
    SELECT *, row_number() OVER (PARTITION BY market_code, duration_band ORDER BY rate_date)
        AS peak_no
    FROM levelled
    WHERE median_rate > 1.15 * usual_rate
)
SELECT market_code, duration_band, min(rate_date) AS start_date, max(rate_date) AS end_date,
       count(*) AS peak_days, max(median_rate) AS top_rate, usual_rate
FROM peaks
GROUP BY market_code, duration_band, usual_rate, rate_date - peak_no::INTEGER
