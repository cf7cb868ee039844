-- uses: median_blend
WITH days AS (
    SELECT property_code, duration_band, rate_date, observed_rate,
           list(vendor_code ORDER BY vendor_code) AS vendors
    FROM median_blend JOIN rate_observations USING (property_code, duration_band, rate_date)
    GROUP BY ALL
),
series AS (
    SELECT property_code, duration_band, min(rate_date) AS first_date, max(rate_date) AS last_date,
           count(*) AS observed_days, arg_max(observed_rate, rate_date) AS current_rate,
           arg_max(vendors, rate_date) AS last_vendors,
           (SELECT max(rate_date) FROM rate_observations) - max(rate_date) AS days_since_observation
    FROM days
    GROUP BY property_code, duration_band
)
SELECT *, days_since_observation > 7 AS is_stale FROM series
