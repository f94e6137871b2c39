SELECT packagename, channel, sdk_version, event, count(imei) AS count, pt
FROM messages
WHERE pt IS NOT NULL
GROUP BY ALL
