WITH spans AS (
    SELECT
        imei, coalesce(app_id, '0') AS app_id, min(pt) AS first_pt, max(pt) AS last_pt,
        min(pt) FILTER (archived) AS old_first, max(pt) FILTER (archived) AS old_last
    FROM (
        SELECT imei, app_id, pt, true AS archived FROM ad_log_archive
        UNION ALL SELECT imei, app_id, pt, false FROM messages
    )
    WHERE imei IS NOT NULL AND pt IS NOT NULL
    GROUP BY ALL
)
SELECT
    imei, app_id, first_pt, last_pt,
    CASE
        WHEN old_first IS NULL THEN 'inserted'
        WHEN first_pt < old_first THEN 'backdated'
        WHEN last_pt > old_last THEN 'extended'
        ELSE 'unchanged'
    END AS merge_state
FROM spans
