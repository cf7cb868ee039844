-- uses: valid_quotes
SELECT property_code, duration_band, rate_date, lead_days,
       first(rate_usd ORDER BY shop_time DESC, line_no DESC)
           FILTER (shop_time::DATE <= rate_date - lead_days) AS rate_usd,
       max(shop_time) FILTER (shop_time::DATE <= rate_date - lead_days) AS shop_time
FROM (SELECT *, unnest([0, 3, 7]) AS lead_days FROM valid_quotes)
GROUP BY property_code, duration_band, rate_date, lead_days
