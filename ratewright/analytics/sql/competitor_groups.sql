-- uses: competitor_pairs, listings
WITH RECURSIVE members AS (
    SELECT DISTINCT property_code, market_code
    FROM rate_observations JOIN listings USING (property_code)
    WHERE duration_band = '1N' AND market_code IS NOT NULL
),
links AS MATERIALIZED (FROM competitor_pairs WHERE round(correlation, 9) >= 0.9),
reached AS (
    SELECT property_code, property_code AS reached_code FROM members
    UNION
    SELECT reached.property_code, competitor_code
    FROM reached JOIN links ON reached_code = links.property_code
)
SELECT property_code, market_code, min(reached_code) AS group_code, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE links.property_code = members.property_code) AS links
FROM members JOIN reached USING (property_code)
GROUP BY members.property_code, market_code
