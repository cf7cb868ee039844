WITH daily AS (
    SELECT vendor_code, reason_code, loaded_at::DATE AS load_date, count(*) AS rejects
    FROM quarantine_log
    WHERE loaded_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(earlier.rejects), 0)::BIGINT
        FROM daily AS earlier
        WHERE earlier.vendor_code IS NOT DISTINCT FROM daily.vendor_code
          AND earlier.reason_code IS NOT DISTINCT FROM daily.reason_code
          AND daily.load_date - earlier.load_date BETWEEN 1 AND 7
    ) AS prior_rejects
    FROM daily
)
SELECT *, prior_rejects > 0 AND 7 * rejects > 3 * prior_rejects AS is_spike FROM compared
