-- uses: dense_grid, median_blend
SELECT grid.property_code, grid.duration_band, grid.rate_date, grid.observed_rate,
       latest.observed_rate AS filled_rate, grid.rate_date > latest.rate_date AS is_gap_filled,
       grid.rate_date - latest.rate_date AS days_since_observation, grid.vendor_count
FROM dense_grid AS grid
ASOF JOIN median_blend AS latest
    ON grid.property_code = latest.property_code AND grid.duration_band = latest.duration_band
    AND grid.rate_date >= latest.rate_date
