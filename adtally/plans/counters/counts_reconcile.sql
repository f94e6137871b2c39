WITH archived AS (
    SELECT
        coalesce(location_id, 'null') AS location_id, coalesce(app_id, 'null') AS app_id,
        coalesce(provider, 'null') AS provider, coalesce(ad_id, 'null') AS ad_id,
        coalesce(ad_type, 'null') AS ad_type, coalesce(data_source, 'null') AS data_source, pt, event,
        count(imei) AS archive_count
    FROM ad_log_archive
    WHERE event IN ('100', '101', '102', '103', '801', '802', '803', '804')
    GROUP BY ALL
),
written AS (
    SELECT
        location_id, app_id, provider, ad_id, ad_type, data_source, pt,
        unnest(['100', '101', '102', '103', '801', '802', '803', '804']) AS event,
        unnest([event100, event101, event102, event103, event801, event802, event803, event804]) AS stored_count
    FROM prior_mid_counts
    WHERE target = 'data_cp_mid_count'
)
SELECT
    *,
    CASE
        WHEN stored_count IS NULL THEN 'missing'
        WHEN archive_count IS NULL THEN 'unbacked'
        WHEN stored_count < archive_count THEN 'low'
        ELSE 'high'
    END AS status
FROM written FULL JOIN archived USING (location_id, app_id, provider, ad_id, ad_type, data_source, pt, event)
WHERE stored_count IS DISTINCT FROM archive_count AND pt BETWEEN '2024-02-19' AND '2024-03-03'
