WITH tallies AS (
    SELECT pt, field_name, field_value, count(*) AS n
    FROM ad_log_archive UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (COLUMNS(* EXCLUDE (pt))))
    GROUP BY ALL
)
SELECT
    pt, field_name, sum(n)::BIGINT AS row_count,
    coalesce(max(n) FILTER (field_value IS NULL), 0) AS null_count,
    coalesce(max(n) FILTER (field_value = ''), 0) AS empty_count,
    count(field_value) AS distinct_count,
    max(length(field_value))::INTEGER AS max_length,
    first(field_value ORDER BY n DESC, field_value) FILTER (field_value IS NOT NULL) AS top_value,
    max(n) FILTER (field_value IS NOT NULL) AS top_count
FROM tallies
GROUP BY ALL
