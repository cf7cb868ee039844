-- uses: validate_accepted
SELECT source_file, vendor_code,
       count(*) FILTER (landed.rate_usd IS NULL) AS inserted,
       count(*) FILTER (landed.rate_usd <> sent.rate_usd) AS changed,
       count(*) FILTER (landed.rate_usd = sent.rate_usd) AS refreshed,
       min(rate_date) AS first_date, max(rate_date) AS last_date
FROM validate_accepted AS sent
LEFT JOIN rate_observations AS landed USING (vendor_code, property_code, rate_date, duration_band)
GROUP BY source_file, vendor_code
