SELECT imei, date_trunc('minute', event_time) AS minute_start, count(DISTINCT ad_id) AS ads, count(*) AS clicks
FROM messages
WHERE event = '101' AND imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY ALL
HAVING ads >= 4
