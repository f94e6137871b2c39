WITH seen AS (
    SELECT DISTINCT imei, coalesce(app_id, '0') AS app_id, date_trunc('week', try_cast(pt AS DATE))::DATE AS week
    FROM ad_log_archive
    WHERE imei IS NOT NULL AND try_cast(pt AS DATE)::VARCHAR = pt AND pt <= '2024-03-03'
),
this_week AS (SELECT *, week = min(week) OVER (PARTITION BY imei, app_id) AS is_new FROM seen),
week_before AS (SELECT imei, app_id, week + 7 AS week, true AS was_active FROM seen)
SELECT
    app_id, week::VARCHAR AS week_start, count(is_new) AS active_users, count(*) FILTER (is_new) AS new_users,
    count(is_new) FILTER (was_active) AS retained_users,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS returning_users,
    count(*) FILTER (is_new IS NULL) AS lost_users
FROM this_week FULL JOIN week_before USING (imei, app_id, week)
WHERE week <= DATE '2024-03-03'
GROUP BY ALL
