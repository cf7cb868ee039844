-- uses: validated_rows
SELECT property_code, duration_band, rate_date, max(line_no) AS line_no,
       arg_max(rate_usd, line_no) AS rate_usd, count(*) AS copies,
       count(DISTINCT rate_usd) AS distinct_rates
FROM validated_rows
WHERE source_file = 'feed_iso' AND reason_code IS NULL
GROUP BY property_code, duration_band, rate_date
