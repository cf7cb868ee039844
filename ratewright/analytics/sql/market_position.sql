-- uses: market_days
SELECT replace(rate_date::VARCHAR, '-', '')::INTEGER AS date_key, property_code, duration_band,
       market_code, filled_rate, count(*) OVER rivals AS competitors,
       rank() OVER (PARTITION BY market_code, duration_band, rate_date ORDER BY filled_rate)
           AS price_rank,
       (avg(filled_rate) OVER rivals)::DOUBLE AS competitor_mean,
       filled_rate / nullif(competitor_mean, 0) AS rate_index
FROM market_days
WINDOW rivals AS (
    PARTITION BY market_code, duration_band, rate_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
