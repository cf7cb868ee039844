-- Each feed's last valid row per landing key.
-- uses: validated_rows
SELECT source_file, line_no, vendor_code, property_code, rate_date, duration_band, rate_usd
FROM validated_rows
WHERE reason_code IS NULL
QUALIFY line_no = max(line_no)
    OVER (PARTITION BY source_file, property_code, rate_date, duration_band)
