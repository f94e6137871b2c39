WITH used AS (SELECT * FROM log_rows WHERE imei IS NOT NULL AND event_time IS NOT NULL),
firsts AS (
    SELECT imei, channel, event_time::DATE AS since
    FROM used
    QUALIFY row_number() OVER (PARTITION BY imei ORDER BY event_time, channel NULLS LAST) = 1
)
SELECT
    firsts.channel, since::VARCHAR AS first_day, count(DISTINCT imei) AS new_users,
    count(DISTINCT imei) FILTER (event_time::DATE - since BETWEEN 1 AND 7) AS returned_users,
    count(DISTINCT imei) FILTER (event = '803' AND event_time::DATE - since <= 7) AS installing_users
FROM firsts JOIN used USING (imei)
GROUP BY ALL
