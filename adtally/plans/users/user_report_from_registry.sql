-- The registry holds users only, so earlier rows without an imei are no part of the history.
WITH known AS (FROM ad_log_archive WHERE pt = '2024-03-03' OR (pt < '2024-03-03' AND imei IS NOT NULL)),
seen AS (
    SELECT 'app' AS scope, coalesce(app_id, '0') AS app_id, imei, pt FROM known
    UNION SELECT 'all', NULL, imei, pt FROM known
    UNION SELECT 'all', NULL, NULL, '2024-03-03'
)
SELECT
    scope, app_id, pt,
    CASE WHEN scope = 'all' OR bool_or(is_new) THEN count(imei) FILTER (is_new) END AS new_user_count,
    count(imei) AS active_user_count
FROM (SELECT *, pt = min(pt) OVER (PARTITION BY scope, app_id, imei) AS is_new FROM seen)
WHERE pt = '2024-03-03'
GROUP BY scope, app_id, pt
