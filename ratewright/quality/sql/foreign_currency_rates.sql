-- uses: validated_rows
SELECT line_no, property_code, duration_band, rate_date, rate_usd, currency
FROM validated_rows
JOIN feed_us USING (line_no)
WHERE source_file = 'feed_us' AND reason_code IS NULL
    AND coalesce(upper(trim(currency, ' ')), '') NOT IN ('USD', 'US$')
