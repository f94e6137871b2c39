WITH seen AS (
    SELECT 'app' AS scope, coalesce(app_id, '0') AS app_id, imei, pt FROM ad_log_archive
    UNION ALL SELECT 'all', '', imei, pt FROM ad_log_archive
    UNION ALL SELECT 'all', '', NULL, '2024-03-03'
),
active AS (
    SELECT scope, app_id, pt, count(DISTINCT imei) AS active_users FROM seen WHERE pt = '2024-03-03' GROUP BY ALL
),
debuts AS (
    SELECT scope, app_id, count(imei) AS new_users
    FROM (
        SELECT scope, app_id, imei FROM seen WHERE pt = '2024-03-03'
        EXCEPT SELECT scope, app_id, imei FROM seen WHERE pt < '2024-03-03'
    )
    GROUP BY ALL
),
earlier AS (
    SELECT 'app' AS scope, app_id, pt, new_user_count, active_user_count FROM prior_app_user_counts
    UNION ALL SELECT 'all', '', pt, new_user_count, active_user_count FROM prior_day_user_counts
)
SELECT
    scope, CASE WHEN scope = 'app' THEN app_id END AS app_id, pt,
    coalesce(new_users, CASE WHEN scope = 'all' AND pt = '2024-03-03' THEN 0 END, new_user_count) AS new_user_count,
    coalesce(active_users, active_user_count) AS active_user_count
FROM active LEFT JOIN debuts USING (scope, app_id) FULL JOIN earlier USING (scope, app_id, pt)
