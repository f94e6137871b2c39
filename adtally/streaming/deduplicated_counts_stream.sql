SELECT
    ad_id, event, pt, count(*) AS messages,
    count(DISTINCT uuid) FILTER (usable) + count(*) FILTER (NOT usable) AS unique_events
FROM (SELECT *, coalesce(trim(uuid, '0-') <> '', false) AS usable FROM messages)
WHERE imei IS NOT NULL AND pt IS NOT NULL
GROUP BY ALL
