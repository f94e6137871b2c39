WITH events AS (
    SELECT imei, coalesce(app_id, '0') AS app_id, event, event_time
    FROM messages
    WHERE imei IS NOT NULL AND event_time IS NOT NULL
),
gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY imei, app_id ORDER BY event_time) AS gap FROM events
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 1800 SECOND) OVER (PARTITION BY imei, app_id ORDER BY event_time) AS number
    FROM gaps
)
SELECT
    imei, app_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event = '101') AS clicks
FROM numbered
GROUP BY imei, app_id, number
