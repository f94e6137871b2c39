WITH counted AS (
    SELECT
        target,
        coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
        coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
        coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, pt,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '100')::BIGINT AS new100,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '101')::BIGINT AS new101,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '102')::BIGINT AS new102,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '103')::BIGINT AS new103,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '801')::BIGINT AS new801,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '802')::BIGINT AS new802,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '803')::BIGINT AS new803,
        sum((imei IS NOT NULL)::INTEGER) FILTER (event = '804')::BIGINT AS new804
    FROM (
        SELECT 'data_cp_mid_count' AS target, * FROM ad_log_archive
        UNION ALL SELECT 'data_' || ad_type || '_mid_count', * FROM ad_log_archive WHERE ad_type IN ('apk', 'link')
        UNION ALL SELECT 'data_gs_mid_count', * FROM ad_log_archive WHERE data_source = 'gs'
    )
    WHERE event IN ('100', '101', '102', '103', '801', '802', '803', '804')
        AND pt BETWEEN '2024-02-26' AND '2024-03-03'
    GROUP BY ALL
)
SELECT
    target, location_id, app_id, provider, ad_id, ad_type, data_source, pt,
    coalesce(new100, event100) AS event100, coalesce(new101, event101) AS event101,
    coalesce(new102, event102) AS event102, coalesce(new103, event103) AS event103,
    coalesce(new801, event801) AS event801, coalesce(new802, event802) AS event802,
    coalesce(new803, event803) AS event803, coalesce(new804, event804) AS event804
FROM prior_mid_counts FULL JOIN counted USING (target, location_id, app_id, provider, ad_id, ad_type, data_source, pt)
WHERE target IN ('data_cp_mid_count', 'data_apk_mid_count', 'data_link_mid_count', 'data_gs_mid_count')
