SELECT table_name, duration_band, count(*) AS n
FROM (
    SELECT 'rate_observations' AS table_name, duration_band FROM rate_observations
    UNION ALL SELECT 'feed_iso', duration_band FROM feed_iso
    UNION ALL SELECT 'feed_base', duration_band FROM feed_base
    UNION ALL SELECT 'feed_corrections', duration_band FROM feed_corrections
)
WHERE duration_band NOT IN ('1N', '2-3N', '4-6N', '7+N')
GROUP BY table_name, duration_band
