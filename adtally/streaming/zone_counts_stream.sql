SELECT zone_id, count(*) AS count, strftime(created_at, '%Y-%m-%d') AS pt
FROM (SELECT zone_id, read_time(create_time) AS created_at FROM messages)
WHERE created_at IS NOT NULL
GROUP BY ALL
