-- Amounts are in hundredths of a cent, so that both medians are whole numbers.
WITH centred AS (
    SELECT *, (rate_usd * 10000)::BIGINT AS amount,
           median((rate_usd * 10000)::BIGINT) OVER (PARTITION BY property_code, duration_band)
               AS centre
    FROM rate_observations
),
spread AS (
    SELECT *, median(abs(amount - centre)) OVER (PARTITION BY property_code, duration_band)
        AS spread
    FROM centred
)
SELECT vendor_code, property_code, rate_date, duration_band, rate_usd,
       (centre::BIGINT * 0.0001)::DECIMAL(12, 4) AS series_median,
       (spread::BIGINT * 0.0001)::DECIMAL(12, 4) AS series_spread
FROM spread
WHERE abs(amount - centre) > 10 * spread
