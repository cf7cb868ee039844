-- uses: tiered_entries
SELECT * EXCLUDE (line_no) FROM tiered_entries
