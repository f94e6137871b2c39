SELECT
    pt, count(*) AS row_count,
    count(DISTINCT imei) FILTER (pt = user_since) AS new_user_count,
    count(DISTINCT (imei, coalesce(app_id, '0'))) FILTER (pt = pair_since AND imei IS NOT NULL) AS new_pair_count
FROM (
    SELECT
        imei, app_id, pt,
        min(pt) OVER (PARTITION BY imei) AS user_since,
        min(pt) OVER (PARTITION BY imei, coalesce(app_id, '0')) AS pair_since
    FROM ad_log_archive
)
WHERE pt >= '2024-02-12' OR pt IS NULL
GROUP BY pt
