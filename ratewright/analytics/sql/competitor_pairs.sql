-- The correlation of every comparable pair of properties in a market, in both directions.
-- uses: median_blend, listings
WITH nights AS (
    SELECT market_code, property_code, rate_date, observed_rate::DOUBLE AS rate
    FROM median_blend JOIN listings USING (property_code)
    WHERE duration_band = '1N'
)
SELECT own.property_code, other.property_code AS competitor_code, market_code,
       count(*) AS shared_days, corr(own.rate, other.rate) AS correlation
FROM nights AS own JOIN nights AS other USING (market_code, rate_date)
WHERE own.property_code <> other.property_code
GROUP BY own.property_code, other.property_code, market_code
HAVING shared_days >= 28 AND min(own.rate) < max(own.rate) AND min(other.rate) < max(other.rate)
