WITH seen AS (
    SELECT coalesce(app_id, '0') AS app_id, imei, pt FROM ad_log_archive
    UNION SELECT NULL, imei, pt FROM ad_log_archive
    UNION SELECT NULL, NULL, (DATE '2024-01-29' + range::INT)::VARCHAR FROM range(35)
),
recounted AS (
    SELECT
        app_id, pt,
        CASE WHEN app_id IS NULL OR bool_or(is_new) THEN count(imei) FILTER (is_new) END AS new_user_count,
        count(imei) AS active_user_count
    FROM (SELECT *, pt = min(pt) OVER (PARTITION BY app_id, imei) AS is_new FROM seen)
    WHERE try_cast(pt AS DATE)::VARCHAR = pt
    GROUP BY app_id, pt
),
stored AS (FROM prior_app_user_counts UNION ALL BY NAME FROM prior_day_user_counts),
compared AS (
    SELECT
        coalesce(s.app_id, r.app_id) AS app_id, coalesce(s.pt, r.pt) AS pt,
        unnest(['new_user_count', 'active_user_count']) AS figure,
        unnest([s.new_user_count, s.active_user_count]) AS stored_count,
        unnest([r.new_user_count, r.active_user_count]) AS archive_count
    FROM stored s FULL JOIN recounted r ON s.app_id IS NOT DISTINCT FROM r.app_id AND s.pt = r.pt
)
SELECT
    CASE WHEN app_id IS NULL THEN 'all' ELSE 'app' END AS scope, *,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN archive_count IS NULL THEN 'unbacked'
        WHEN stored_count < archive_count THEN 'low'
        ELSE 'high'
    END AS status
FROM compared
WHERE pt BETWEEN '2024-01-29' AND '2024-03-03' AND coalesce(stored_count, 0) != coalesce(archive_count, 0)
