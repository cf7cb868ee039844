-- uses: fct_daily_rates, dim_date, dim_property
WITH star AS (
    SELECT *, list_position(['1N', '2-3N', '4-6N', '7+N'], duration_band)::INTEGER AS sort_order
    FROM fct_daily_rates
    LEFT JOIN dim_date USING (date_key)
    LEFT JOIN dim_property USING (property_code)
)
SELECT date_key, property_code, duration_band, filled_rate, is_gap_filled, day_name, market_code,
       size_tier, ['1 night', '2-3 nights', '4-6 nights', '7+ nights'][sort_order] AS band_label,
       sort_order
FROM star
