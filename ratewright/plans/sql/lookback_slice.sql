-- uses: fct_daily_rates, refresh_cutoff
SELECT * FROM fct_daily_rates WHERE date_key >= (FROM refresh_cutoff)
