-- Every row of the five feeds in the common shape. feed_no is the processing order.
WITH raw AS (
    SELECT 'feed_iso' AS source_file, 1 AS feed_no, 'ALDER' AS vendor_code, line_no,
           property_code, rate_date, duration_band, rate_usd AS rate, shop_ts
    FROM feed_iso
    UNION ALL
    SELECT 'feed_us', 2, 'BIRCH', line_no, hotel_id,
           CASE WHEN regexp_full_match(shop_date, '\d\d?/\d\d?/\d{4}')
               AND shop_date NOT LIKE '%/0000'
                THEN try_strptime(shop_date, '%m/%d/%Y')::DATE::VARCHAR END,
           CASE los_bucket WHEN '1' THEN '1N' WHEN '2-3' THEN '2-3N'
                           WHEN '4-6' THEN '4-6N' WHEN '7plus' THEN '7+N' END,
           price, NULL
    FROM feed_us
    UNION ALL
    SELECT 'feed_cents', 3, 'CEDAR', line_no, prop, "date", band, rate_cents, NULL FROM feed_cents
    UNION ALL
    SELECT 'feed_base', 4, 'DOGWOOD', line_no, property_code, rate_date, duration_band, rate_usd,
           NULL
    FROM feed_base
    UNION ALL
    SELECT 'feed_corrections', 5, 'DOGWOOD', line_no, property_code, rate_date, duration_band,
           rate_usd, NULL
    FROM feed_corrections
),
priced AS (
    SELECT *,
           CASE WHEN source_file = 'feed_cents' THEN []
                ELSE ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan',
                      '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN']
           END AS markers,
           CASE WHEN regexp_full_match(rate, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(rate) AS DECIMAL(34, 20)) END AS amount
    FROM raw
)
SELECT source_file, feed_no, line_no, vendor_code,
       CASE WHEN NOT list_contains(markers, property_code) THEN property_code END AS property_code,
       CASE WHEN NOT list_contains(markers, rate_date) THEN rate_date END AS rate_date,
       CASE WHEN NOT list_contains(markers, duration_band) THEN duration_band END AS duration_band,
       TRY_CAST(CASE WHEN source_file = 'feed_cents' THEN round(amount) * 0.01 ELSE round(amount,
           2) END
                AS DECIMAL(9, 2)) AS rate_usd,
       shop_ts
FROM priced
