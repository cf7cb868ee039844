-- uses: fct_daily_rates
-- with: corrected_fact = fct_daily_rates over corrected_landing
SELECT changed.*, earlier.filled_rate AS old_filled_rate
FROM (FROM corrected_fact EXCEPT FROM fct_daily_rates) AS changed
LEFT JOIN fct_daily_rates AS earlier USING (date_key, property_code, duration_band)
