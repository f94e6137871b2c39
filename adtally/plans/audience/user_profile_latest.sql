SELECT
    imei, min(event_time) AS first_seen, max(event_time) AS last_seen,
    last(brand ORDER BY event_time, brand) FILTER (brand <> '') AS brand,
    last(model ORDER BY event_time, model) FILTER (model <> '') AS model,
    last(os_version ORDER BY event_time, os_version) FILTER (os_version <> '') AS os_version,
    last(language ORDER BY event_time, language) FILTER (language <> '') AS language,
    last(oper ORDER BY event_time, oper) FILTER (oper <> '') AS oper,
    count(DISTINCT event_time::DATE) AS active_days, count(DISTINCT coalesce(app_id, '0')) AS apps,
    count(*) FILTER (event = '100') AS impressions, count(*) FILTER (event = '101') AS clicks,
    count(*) FILTER (event = '803') AS installs
FROM log_rows
WHERE imei IS NOT NULL AND event_time IS NOT NULL
GROUP BY imei
