-- uses: market_days
SELECT market_code, duration_band, rate_date, count(*) AS properties,
       count(observed_rate) AS observed_properties,
       (floor(median((filled_rate * 100)::BIGINT))::BIGINT * 0.01)::DECIMAL(9, 2) AS median_rate,
       sum(filled_rate::DOUBLE * rooms) FILTER (rooms > 0) / sum(rooms) FILTER (rooms > 0)
           AS room_weighted_rate
FROM market_days
GROUP BY market_code, duration_band, rate_date
