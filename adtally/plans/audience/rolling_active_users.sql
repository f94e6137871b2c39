WITH valid AS (
    SELECT imei, app_id, try_cast(pt AS DATE) AS day
    FROM ad_log_archive
    WHERE imei IS NOT NULL AND try_cast(pt AS DATE)::VARCHAR = pt
),
seen AS (
    SELECT 'app' AS scope, coalesce(app_id, '0') AS app_id, imei, day FROM valid
    UNION SELECT 'all', NULL, imei, day FROM valid
)
SELECT
    scope, app_id, report_day::VARCHAR AS pt,
    count(DISTINCT imei) FILTER (day = report_day) AS dau,
    count(DISTINCT imei) FILTER (day > report_day - 7) AS wau,
    count(DISTINCT imei) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT day AS report_day FROM valid) JOIN seen ON day BETWEEN report_day - 29 AND report_day
GROUP BY scope, app_id, report_day
