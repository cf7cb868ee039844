-- uses: market_days
WITH steps AS (
    SELECT *, lag(filled_rate) OVER (PARTITION BY property_code, duration_band ORDER BY rate_date)
        AS earlier
    FROM market_days
),
factors AS (
    SELECT market_code, rate_date, count(ratio) AS matched_series,
           coalesce(geomean(ratio), 1) AS daily_factor
    FROM (SELECT *, CASE WHEN filled_rate > 0 AND earlier > 0 THEN filled_rate::DOUBLE / earlier END
        AS ratio FROM steps)
    GROUP BY market_code, rate_date
)
SELECT *, 100 * product(daily_factor) OVER (PARTITION BY market_code ORDER BY rate_date)
    AS price_index
FROM factors
