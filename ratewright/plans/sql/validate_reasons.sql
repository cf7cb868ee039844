-- uses: validated_rows
SELECT source_file, line_no, vendor_code, property_code, rate_date, duration_band, rate_usd,
       reason_code
FROM validated_rows
