WITH daily AS (
    SELECT imei, pt, count(DISTINCT nullif(android_id, '')) AS ids FROM ad_log_archive WHERE pt IS NOT NULL GROUP BY ALL
)
SELECT
    imei, count(DISTINCT nullif(android_id, '')) AS android_ids, count(DISTINCT nullif(model, '')) AS models,
    coalesce(max(ids), 0) AS peak_daily_ids, count(*) AS row_count,
    count(*) / (SELECT count(*) FROM ad_log_archive) AS row_share
FROM ad_log_archive LEFT JOIN daily USING (imei, pt)
WHERE imei IS NOT NULL
GROUP BY imei
HAVING android_ids > 1 OR models > 1
