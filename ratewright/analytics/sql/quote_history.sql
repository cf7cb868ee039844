-- uses: valid_quotes
WITH kept AS (
    SELECT property_code, duration_band, rate_date, shop_time,
           arg_max(rate_usd, line_no) AS rate_usd
    FROM valid_quotes
    GROUP BY property_code, duration_band, rate_date, shop_time
),
islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY property_code, duration_band,
               rate_date ORDER BY shop_time)
           - row_number() OVER (
               PARTITION BY property_code, duration_band, rate_date, rate_usd ORDER BY shop_time
           ) AS island
    FROM kept
)
SELECT property_code, duration_band, rate_date, (row_number() OVER in_time)::INTEGER AS version_no,
       rate_usd, min(shop_time) AS valid_from, lead(min(shop_time)) OVER in_time AS valid_to,
       count(*) AS quote_count
FROM islands
GROUP BY property_code, duration_band, rate_date, rate_usd, island
WINDOW in_time AS (PARTITION BY property_code, duration_band, rate_date ORDER BY min(shop_time))
