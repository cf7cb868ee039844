SELECT min(rate_date) + unnest(range(max(rate_date) - min(rate_date) + 1))::INTEGER AS rate_date
FROM rate_observations
