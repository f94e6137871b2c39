WITH ranked AS (
    SELECT
        pt, coalesce(trim(uuid, '0-') <> '', false) AS usable,
        row_number() OVER (PARTITION BY uuid ORDER BY pt NULLS LAST, event_time NULLS LAST) AS place
    FROM log_rows
)
SELECT
    pt, count(*) AS rows_in, count(*) FILTER (NOT usable OR place = 1) AS rows_kept,
    count(*) FILTER (usable AND place > 1) AS rows_removed, count(*) FILTER (NOT usable) AS rows_without_id
FROM ranked
GROUP BY pt
