WITH records AS (SELECT loaded_at, string_split(raw_record, '|') AS part FROM quarantine_log),
mended AS (
    SELECT loaded_at, part[1] AS vendor_code, part[2] AS property_code,
           CASE WHEN regexp_full_match(part[3], '\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?')
                     AND part[3] NOT LIKE '%0000%'
                THEN try_strptime(part[3], ['%m/%d/%Y', '%Y-%m-%d'])::DATE END AS rate_date,
           replace(trim(part[4], ' '), 'n', 'N') AS duration_band,
           CASE WHEN regexp_full_match(part[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(round(TRY_CAST(trim(part[5]) AS DECIMAL(34, 20)), 2) AS DECIMAL(9, 2))
           END AS rate_usd
    FROM records
    WHERE len(part) = 5
)
SELECT vendor_code, property_code, rate_date, duration_band,
       first(rate_usd ORDER BY loaded_at DESC NULLS LAST, rate_usd DESC) AS rate_usd,
       count(*) AS record_count
FROM mended
ANTI JOIN rate_observations USING (vendor_code, property_code, rate_date, duration_band)
WHERE NOT regexp_full_match(vendor_code, '[\t-\r\x{85}\p{Z}]*')
  AND NOT regexp_full_match(property_code, '[\t-\r\x{85}\p{Z}]*')
  AND rate_date IS NOT NULL AND duration_band IN ('1N', '2-3N', '4-6N', '7+N') AND rate_usd > 0
GROUP BY vendor_code, property_code, rate_date, duration_band
