WITH scoped AS (
    SELECT
        imei, unnest([coalesce(app_id, '0'), NULL]) AS app_id, pt,
        (imei IN (SELECT imei FROM erasure_requests WHERE trim(imei, '0') <> '' AND imei <> 'unknown')) IS TRUE
            AS erased
    FROM ad_log_archive
),
cells AS (
    SELECT
        app_id, pt, count(*) FILTER (erased) AS rows_erased, count(*) FILTER (NOT erased) AS rows_left,
        count(DISTINCT imei) FILTER (NOT erased AND pt = first_pt) AS new_users,
        count(DISTINCT imei) FILTER (NOT erased) AS active_users
    FROM (SELECT *, min(pt) OVER (PARTITION BY imei, app_id) AS first_pt FROM scoped)
    GROUP BY app_id, pt
),
reports AS (FROM prior_app_user_counts UNION ALL BY NAME FROM prior_day_user_counts)
SELECT
    CASE WHEN coalesce(c.app_id, r.app_id) IS NULL THEN 'all' ELSE 'app' END AS scope,
    coalesce(c.app_id, r.app_id) AS app_id, coalesce(c.pt, r.pt) AS pt,
    coalesce(c.rows_erased, 0) AS rows_erased, coalesce(rows_left, 0) AS rows_left,
    CASE WHEN c.rows_erased > 0 AND c.pt IS NOT NULL THEN new_users ELSE new_user_count END AS new_user_count,
    CASE WHEN c.rows_erased > 0 AND c.pt IS NOT NULL THEN active_users ELSE active_user_count END AS active_user_count
FROM cells c FULL JOIN reports r ON c.app_id IS NOT DISTINCT FROM r.app_id AND c.pt = r.pt
