-- uses: fct_daily_rates, date_spine
SELECT 'dim_date' AS table_name, count(*) AS row_count, 10 AS column_count FROM date_spine
UNION ALL SELECT 'dim_property', count(*), 6 FROM property_list
UNION ALL SELECT 'dim_duration_band', 4, 3
UNION ALL SELECT 'fct_daily_rates', count(*), 8 FROM fct_daily_rates
