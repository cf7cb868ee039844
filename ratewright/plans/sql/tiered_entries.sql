-- Every entry of the property list with its size tier.
SELECT *, ['Small', 'Mid', 'Large'][1 + coalesce((rooms >= 150)::INT + (rooms >= 300)::INT, 0)]
    AS size_tier
FROM property_list
