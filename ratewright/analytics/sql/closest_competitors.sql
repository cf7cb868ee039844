-- uses: competitor_pairs
SELECT property_code,
       row_number() OVER (
           PARTITION BY property_code ORDER BY round(correlation, 9) DESC, competitor_code
       )::INTEGER AS competitor_rank,
       competitor_code, market_code, shared_days, correlation
FROM competitor_pairs
QUALIFY competitor_rank <= 5
