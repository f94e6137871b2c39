SELECT *, clicks / nullif(impressions, 0) AS click_rate
FROM (
    SELECT
        provider, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start,
        count(*) FILTER (event = '100') AS impressions, count(*) FILTER (event = '101') AS clicks
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM messages)
    WHERE event IN ('100', '101') AND imei IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
