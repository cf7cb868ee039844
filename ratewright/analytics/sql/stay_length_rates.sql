-- uses: daily_rates_filled
SELECT property_code, rate_date,
       max(filled_rate) FILTER (duration_band = '1N') AS rate_1n,
       max(filled_rate) FILTER (duration_band = '2-3N') AS rate_2_3n,
       max(filled_rate) FILTER (duration_band = '4-6N') AS rate_4_6n,
       max(filled_rate) FILTER (duration_band = '7+N') AS rate_7n,
       (count(*) FILTER (is_gap_filled))::INTEGER AS filled_bands,
       rate_7n::DOUBLE / nullif(rate_1n, 0) AS long_stay_ratio,
       list(filled_rate ORDER BY duration_band) <> list(filled_rate ORDER BY filled_rate DESC)
           AS is_inverted
FROM daily_rates_filled
WHERE duration_band IN ('1N', '2-3N', '4-6N', '7+N')
GROUP BY property_code, rate_date
