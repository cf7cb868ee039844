-- uses: last_rows_per_feed
SELECT vendor_code, property_code, rate_date, duration_band,
       CASE WHEN landed.rate_usd IS NULL THEN 'inserted'
            WHEN landed.rate_usd <> batch.rate_usd THEN 'changed' ELSE 'refreshed' END AS outcome,
       landed.rate_usd AS old_rate, batch.rate_usd AS new_rate, landed.loaded_at AS old_loaded_at
FROM last_rows_per_feed AS batch
LEFT JOIN rate_observations AS landed USING (vendor_code, property_code, rate_date, duration_band)
WHERE source_file = 'feed_us'
