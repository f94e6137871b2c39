WITH seen AS (
    SELECT unnest(['old', 'restated']) AS edition, imei, coalesce(app_id, '0') AS app_id, pt FROM ad_log_archive
    UNION SELECT 'restated', imei, coalesce(app_id, '0'), pt FROM messages
)
SELECT
    app_id, pt,
    count(*) FILTER (edition = 'old' AND is_new) AS old_new,
    count(*) FILTER (edition = 'restated' AND is_new) AS restated_new,
    count(*) FILTER (edition = 'old') AS old_active,
    count(*) FILTER (edition = 'restated') AS restated_active
FROM (SELECT *, pt = min(pt) OVER (PARTITION BY edition, imei, app_id) AS is_new FROM seen WHERE imei IS NOT NULL)
WHERE pt <= '2024-03-03'
GROUP BY ALL
HAVING old_new <> restated_new OR old_active <> restated_active
