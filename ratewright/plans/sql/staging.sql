SELECT vendor_code, property_code, rate_date, duration_band, rate_usd, loaded_at
FROM rate_observations
