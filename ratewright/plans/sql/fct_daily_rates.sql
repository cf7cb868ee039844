-- uses: daily_rates_filled
SELECT replace(rate_date::VARCHAR, '-', '')::INTEGER AS date_key, * EXCLUDE (rate_date)
FROM daily_rates_filled
