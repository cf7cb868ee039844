SELECT property_code, count(property_code) AS n FROM property_list GROUP BY property_code
HAVING n > 1
