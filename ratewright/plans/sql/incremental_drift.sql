-- uses: fct_daily_rates, fct_incremental
SELECT date_key, property_code, duration_band,
       CASE WHEN kept.filled_rate IS NULL THEN 'missing' ELSE 'changed' END AS difference,
       kept.filled_rate AS stored_rate, rebuilt.filled_rate AS rebuilt_rate,
       kept.vendor_count AS stored_vendors, rebuilt.vendor_count AS rebuilt_vendors
FROM (FROM fct_daily_rates EXCEPT FROM fct_incremental) AS rebuilt
LEFT JOIN fct_incremental AS kept USING (date_key, property_code, duration_band)
