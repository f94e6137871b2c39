WITH counter_rows AS (
    SELECT
        coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
        coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
        coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, pt,
        count(imei) AS events
    FROM messages
    WHERE pt > '2024-03-08' AND event IN ('100', '101', '102', '103', '801', '802', '803', '804')
    GROUP BY ALL
),
outputs AS (
    SELECT 'archive' AS target, pt, (imei IS NOT NULL)::BIGINT AS events FROM messages
    UNION ALL SELECT 'data_cp_mid_count', pt, events FROM counter_rows
    UNION ALL SELECT 'data_apk_mid_count', pt, events FROM counter_rows WHERE ad_type = 'apk'
    UNION ALL SELECT 'data_link_mid_count', pt, events FROM counter_rows WHERE ad_type = 'link'
    UNION ALL SELECT 'data_gs_mid_count', pt, events FROM counter_rows WHERE data_source = 'gs'
)
SELECT target, pt, count(*) AS stored_rows, sum(events)::BIGINT AS counted_events FROM outputs GROUP BY ALL
