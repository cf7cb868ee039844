-- uses: fct_daily_rates, dim_date, check_unique, check_relationships
WITH bands AS (SELECT unnest(['1N', '2-3N', '4-6N', '7+N']) AS duration_band),
nulls AS (
    SELECT 'landing' AS model,
           unnest(['vendor_code', 'property_code', 'rate_date', 'rate_usd']) AS name,
           count(*) - unnest([count(vendor_code), count(property_code), count(rate_date),
               count(rate_usd)]) AS n
    FROM rate_observations
    UNION ALL SELECT 'staging', 'rate_usd', count(*) - count(rate_usd) FROM rate_observations
    UNION ALL SELECT 'dim_date', 'date_key', count(*) - count(date_key) FROM dim_date
    UNION ALL SELECT 'dim_duration_band', 'duration_band', count(*) - count(duration_band)
    FROM bands
    UNION ALL
    SELECT 'dim_property', unnest(['property_code', 'market_code']),
           count(*) - unnest([count(property_code), count(market_code)])
    FROM property_list
    UNION ALL
    SELECT 'fct_daily_rates', unnest(['date_key', 'property_code', 'duration_band', 'filled_rate']),
           count(*) - unnest([count(date_key), count(property_code), count(duration_band),
               count(filled_rate)])
    FROM fct_daily_rates
),
counts AS (
    SELECT model, 'not_null' AS check_name, name AS column_name, n AS violations FROM nulls
    UNION ALL SELECT 'dim_property', 'unique', 'property_code', count(*) FROM check_unique
    UNION ALL SELECT 'dim_date', 'unique', 'date_key', count(*) - count(DISTINCT date_key)
    FROM dim_date
    UNION ALL
    SELECT 'dim_duration_band', 'unique', 'duration_band', count(*) - count(DISTINCT duration_band)
    FROM bands
    UNION ALL
    SELECT 'staging', 'accepted_values', 'duration_band', count(DISTINCT duration_band)
    FROM rate_observations ANTI JOIN bands USING (duration_band)
    UNION ALL
    SELECT 'staging', 'positive_value', 'rate_usd', count(*) FROM rate_observations
    WHERE rate_usd <= 0
    UNION ALL
    SELECT 'fct_daily_rates', unnest(['accepted_values', 'relationships']), 'duration_band',
           unnest([count(DISTINCT duration_band), count(*)])
    FROM fct_daily_rates ANTI JOIN bands USING (duration_band)
    UNION ALL
    SELECT 'fct_daily_rates', 'relationships', 'date_key', count(*)
    FROM fct_daily_rates ANTI JOIN dim_date USING (date_key)
    UNION ALL SELECT 'fct_daily_rates', 'relationships', 'property_code', count(*)
    FROM check_relationships
    UNION ALL
    SELECT 'fct_daily_rates', 'positive_value', 'filled_rate', count(*)
    FROM fct_daily_rates WHERE filled_rate <= 0
    UNION ALL
    SELECT 'fct_daily_rates', 'unique_combination', '*', count(*)
    FROM (SELECT 1 FROM fct_daily_rates GROUP BY date_key, property_code, duration_band
        HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_daily_rates', 'gap_fill_consistency', '*', count(*)
    FROM fct_daily_rates
    WHERE if(is_gap_filled, vendor_count > 0 OR observed_rate IS NOT NULL, observed_rate IS NULL)
)
SELECT *, violations = 0 AS passed FROM counts
