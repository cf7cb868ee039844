SELECT property_code, rate_date, duration_band, count(*) AS n FROM feed_iso GROUP BY ALL
HAVING n > 1
