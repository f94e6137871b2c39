WITH members AS (SELECT DISTINCT imei, coalesce(app_id, '0') AS app FROM ad_log_archive WHERE imei IS NOT NULL),
sized AS (SELECT *, count(*) OVER (PARTITION BY app) AS users FROM members)
SELECT
    a.app AS app_a, b.app AS app_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.imei = b.imei AND a.app < b.app
GROUP BY a.app, b.app, a.users, b.users
HAVING count(*) >= 2
