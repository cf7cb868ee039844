-- uses: fct_daily_rates
SELECT * FROM fct_daily_rates ANTI JOIN property_list USING (property_code)
