-- with: merged_fact = fct_daily_rates over merged_landing
SELECT * FROM merged_fact
