-- The filled daily rates of the properties that have a market.
-- uses: daily_rates_filled, listings
SELECT daily_rates_filled.*, market_code, rooms
FROM daily_rates_filled JOIN listings USING (property_code)
WHERE market_code IS NOT NULL
