-- uses: daily_rates_filled
WITH vendors AS (SELECT list(DISTINCT vendor_code) FROM rate_observations),
blends_without AS (
    SELECT dropped, property_code, duration_band, rate_date,
           floor(median((rate_usd * 100)::BIGINT))::BIGINT * 0.01 AS rate
    FROM (SELECT *, unnest((FROM vendors)) AS dropped FROM rate_observations)
    WHERE vendor_code <> dropped
    GROUP BY dropped, property_code, duration_band, rate_date
)
SELECT fact.dropped AS vendor_code, count(*) FILTER (rate IS NULL) AS rows_lost,
       count(*) FILTER (NOT is_gap_filled AND other.rate_date < fact.rate_date)
           AS rows_newly_filled,
       count(*) FILTER (rate <> filled_rate) AS rows_changed,
       coalesce(sum(abs(rate - filled_rate)), 0)::DECIMAL(20, 2) AS total_change
FROM (SELECT *, unnest((FROM vendors)) AS dropped FROM daily_rates_filled) AS fact
ASOF LEFT JOIN blends_without AS other
    ON fact.dropped = other.dropped AND fact.property_code = other.property_code
    AND fact.duration_band = other.duration_band AND fact.rate_date >= other.rate_date
GROUP BY fact.dropped
