WITH log AS (SELECT app_id, imei, pt FROM ad_log_archive UNION ALL SELECT app_id, imei, pt FROM messages),
seen AS (
    SELECT 'app' AS scope, coalesce(app_id, '0') AS app_id, imei, pt FROM log
    UNION SELECT 'all', NULL, imei, pt FROM log
    UNION SELECT 'all', NULL, NULL, (DATE '2024-03-04' + ahead::INTEGER)::VARCHAR FROM range(7) days(ahead)
)
SELECT
    scope, app_id, pt,
    CASE WHEN scope = 'all' OR bool_or(is_new) THEN count(imei) FILTER (is_new) END AS new_user_count,
    count(imei) AS active_user_count
FROM (SELECT *, pt = min(pt) OVER (PARTITION BY scope, app_id, imei) AS is_new FROM seen)
WHERE pt BETWEEN '2024-03-04' AND '2024-03-10'
GROUP BY scope, app_id, pt
