WITH gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY imei ORDER BY event_time) AS gap
    FROM log_rows
    WHERE imei IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > INTERVAL 1800 SECOND) OVER (PARTITION BY imei ORDER BY event_time) AS session_no
    FROM gaps
)
SELECT
    imei, session_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
    count(*) FILTER (event = '100') AS impressions, count(*) FILTER (event = '101') AS clicks,
    count(DISTINCT coalesce(app_id, '0')) AS apps
FROM numbered
GROUP BY ALL
