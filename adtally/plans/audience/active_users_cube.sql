SELECT
    pt, grouping(channel, brand, os_version)::INTEGER AS rolled_up, channel, brand, os_version,
    count(DISTINCT imei) FILTER (is_new) AS new_user_count, count(DISTINCT imei) AS active_user_count
FROM (
    SELECT *, pt = min(pt) OVER (PARTITION BY imei) AS is_new FROM ad_log_archive WHERE imei IS NOT NULL AND pt IS NOT NULL
)
GROUP BY pt, CUBE (channel, brand, os_version)
