-- uses: date_spine
WITH days AS (
    SELECT *, unnest((SELECT list(rate_date) FROM date_spine)) AS rate_date
    FROM (SELECT DISTINCT vendor_code, property_code, duration_band FROM rate_observations)
)
SELECT days.vendor_code, days.property_code, days.rate_date, days.duration_band,
       CASE WHEN latest.rate_date = days.rate_date THEN latest.rate_usd END AS rate_usd,
       latest.rate_usd AS filled_rate, days.rate_date - latest.rate_date AS days_since_observation
FROM days
ASOF JOIN rate_observations AS latest
    ON days.vendor_code = latest.vendor_code AND days.property_code = latest.property_code
    AND days.duration_band = latest.duration_band AND days.rate_date >= latest.rate_date
