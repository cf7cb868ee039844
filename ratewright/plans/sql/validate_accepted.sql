-- uses: validated_rows
SELECT source_file, line_no, vendor_code, property_code, rate_date, duration_band, rate_usd
FROM validated_rows
WHERE reason_code IS NULL
QUALIFY row_number() OVER (
    PARTITION BY vendor_code, property_code, rate_date, duration_band
    ORDER BY feed_no DESC, line_no DESC
) = 1
