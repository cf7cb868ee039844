SELECT 'feed_cents' AS table_name, 'prop' AS column_name, line_no FROM feed_cents WHERE prop IS NULL
UNION ALL SELECT 'feed_cents', 'date', line_no FROM feed_cents WHERE "date" IS NULL
UNION ALL SELECT 'feed_cents', 'band', line_no FROM feed_cents WHERE band IS NULL
UNION ALL SELECT 'feed_cents', 'rate_cents', line_no FROM feed_cents WHERE rate_cents IS NULL
UNION ALL SELECT 'property_list', 'property_code', line_no FROM property_list
WHERE property_code IS NULL
UNION ALL SELECT 'property_list', 'market_code', line_no FROM property_list
WHERE market_code IS NULL
