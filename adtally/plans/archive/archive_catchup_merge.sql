WITH offered AS (
    SELECT pt, uuid, row_number() OVER (PARTITION BY uuid ORDER BY arrived_at, partition_no, msg_offset) AS place
    FROM messages
),
fates AS (
    SELECT pt, 'held' AS fate FROM ad_log_archive
    UNION ALL
    SELECT
        pt,
        CASE
            WHEN trim(uuid, '0-') <> '' AND (place > 1 OR uuid IN (SELECT uuid FROM ad_log_archive)) THEN 'skipped'
            ELSE 'inserted'
        END
    FROM offered
)
SELECT
    pt, count(*) FILTER (fate = 'held') AS rows_before, count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'skipped') AS skipped, count(*) FILTER (fate <> 'skipped') AS rows_after
FROM fates
GROUP BY pt
