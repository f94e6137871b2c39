WITH live AS (
    SELECT DISTINCT imei, coalesce(app_id, '0') AS app_id, pt FROM messages WHERE imei IS NOT NULL AND pt IS NOT NULL
),
firsts AS (
    SELECT imei, app_id, min(pt) AS first_pt
    FROM (SELECT * FROM live UNION ALL SELECT imei, coalesce(app_id, '0'), pt FROM ad_log_archive)
    GROUP BY ALL
)
SELECT app_id, pt, count(*) FILTER (pt = first_pt) AS new_user_count, count(*) AS active_user_count
FROM live JOIN firsts USING (imei, app_id)
GROUP BY ALL
