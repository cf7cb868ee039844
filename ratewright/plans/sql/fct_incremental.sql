-- uses: fct_daily_rates
-- with: earlier_fact = fct_daily_rates over earlier_landing
-- with: cutoff = refresh_cutoff over earlier_landing
SELECT * FROM earlier_fact WHERE date_key < (FROM cutoff)
UNION ALL
SELECT * FROM fct_daily_rates WHERE date_key >= (FROM cutoff)
