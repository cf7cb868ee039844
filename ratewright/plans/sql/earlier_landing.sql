-- Landing as the earlier build saw it.
SELECT * FROM rate_observations WHERE loaded_at < TIMESTAMP '2024-03-04'
