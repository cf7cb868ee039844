-- uses: last_rows_per_feed
SELECT property_code, duration_band, rate_date, correction.rate_usd AS corrected_rate,
       coalesce(base.rate_usd, landed.rate_usd) AS previous_rate,
       CASE WHEN base.rate_usd IS NOT NULL THEN 'base'
            WHEN landed.rate_usd IS NOT NULL THEN 'landing' ELSE 'nothing' END AS replaced,
       (corrected_rate - previous_rate)::DECIMAL(10, 2) AS rate_change
FROM (FROM last_rows_per_feed WHERE source_file = 'feed_corrections') AS correction
LEFT JOIN (FROM last_rows_per_feed WHERE source_file = 'feed_base') AS base
    USING (property_code, duration_band, rate_date)
LEFT JOIN (FROM rate_observations WHERE vendor_code = 'DOGWOOD') AS landed
    USING (property_code, duration_band, rate_date)
