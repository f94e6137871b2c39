SELECT
    coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
    coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
    coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, event, pt,
    count(imei) AS full_count,
    sum((imei IS NOT NULL)::INTEGER) FILTER (event_time::DATE > arrived_at::DATE - 2)::BIGINT AS written_count
FROM messages
WHERE pt IS NOT NULL AND event IN ('100', '101', '102', '103', '801', '802', '803', '804')
GROUP BY ALL
