WITH compared AS (
    SELECT own.vendor_code, property_code, duration_band, rate_date, own.rate_usd,
           median(peer.rate_usd::DECIMAL(10, 3)) AS peer_rate
    FROM rate_observations AS own
    JOIN rate_observations AS peer USING (property_code, duration_band, rate_date)
    WHERE own.vendor_code <> peer.vendor_code AND own.rate_usd > 0 AND peer.rate_usd > 0
    GROUP BY ALL
)
SELECT vendor_code, date_trunc('week', rate_date)::DATE AS week_start, count(*) AS compared,
       count(*) FILTER (rate_usd > peer_rate) AS above_peers,
       count(*) FILTER (rate_usd < peer_rate) AS below_peers,
       median(rate_usd::DOUBLE / peer_rate) AS median_ratio
FROM compared
GROUP BY vendor_code, week_start
