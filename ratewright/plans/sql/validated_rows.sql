-- Every normalised row with its parsed date, its shop time and its reason, if it has one.
-- uses: normalised_rows
WITH typed AS (
    SELECT * EXCLUDE (rate_date, shop_ts), rate_date AS date_text,
           CASE WHEN regexp_full_match(rate_date, '\d{4}-\d\d?-\d\d?')
               AND rate_date NOT LIKE '0000%'
                THEN TRY_CAST(rate_date AS DATE) END AS rate_date,
           CASE WHEN regexp_full_match(shop_ts, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND shop_ts NOT LIKE '0000%'
                THEN TRY_CAST(shop_ts AS TIMESTAMP) END AS shop_time
    FROM normalised_rows
)
SELECT *,
       CASE WHEN regexp_full_match(coalesce(property_code, ''), '[\t-\r\x{85}\p{Z}]*')
                 THEN 'MISSING_PROPERTY'
            WHEN rate_date IS NULL THEN 'BAD_DATE'
            WHEN coalesce(duration_band, '') NOT IN ('1N', '2-3N', '4-6N', '7+N') THEN 'BAD_BAND'
            WHEN coalesce(rate_usd, 0) <= 0 THEN 'NON_POSITIVE_RATE'
       END AS reason_code
FROM typed
