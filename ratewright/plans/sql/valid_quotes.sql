-- The valid rows that say when their price was seen.
-- uses: validated_rows
SELECT line_no, property_code, duration_band, rate_date, shop_time, rate_usd
FROM validated_rows
WHERE source_file = 'feed_iso' AND reason_code IS NULL AND shop_time IS NOT NULL
