WITH fields AS (
    SELECT 'feed_iso' AS source_file, column_name, value
    FROM feed_iso UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL SELECT 'feed_us', column_name, value
    FROM feed_us UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL SELECT 'feed_cents', column_name, value
    FROM feed_cents UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL SELECT 'feed_base', column_name, value
    FROM feed_base UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
    UNION ALL SELECT 'feed_corrections', column_name, value
    FROM feed_corrections
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE line_no)))
),
counted AS (SELECT *, count(value) OVER (PARTITION BY source_file, column_name, value) AS n
    FROM fields),
declared AS (
    SELECT table_name AS source_file, column_name
    FROM information_schema.columns
    WHERE table_name IN ('feed_iso', 'feed_us', 'feed_cents', 'feed_base', 'feed_corrections')
      AND column_name <> 'line_no'
)
SELECT source_file, column_name, count(n) AS row_count, count(n) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*')) AS blank_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) AS top_value, coalesce(max(n), 0) AS top_count
FROM declared
LEFT JOIN counted USING (source_file, column_name)
GROUP BY source_file, column_name
