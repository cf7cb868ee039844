-- The last entry of each listed code.
-- uses: tiered_entries
SELECT * FROM tiered_entries
WHERE property_code IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY property_code)
