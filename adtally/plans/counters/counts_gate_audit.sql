SELECT
    job,
    CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN event_time IS NULL THEN 'no_time'
        WHEN coalesce(event, '') NOT IN ('100', '101', '102', '103', '801', '802', '803', '804') THEN 'other_event'
        WHEN job = 'apk_link' AND coalesce(ad_type, '') NOT IN ('apk', 'link') THEN 'other_job'
        WHEN job = 'gs' AND data_source IS DISTINCT FROM 'gs' THEN 'other_job'
        WHEN pt <= '2024-03-08' THEN 'stale'
        WHEN imei IS NULL THEN 'no_user'
        ELSE 'counted'
    END AS outcome,
    count(*) AS messages
FROM (SELECT *, unnest(['cp', 'apk_link', 'gs']) AS job FROM messages)
GROUP BY ALL
