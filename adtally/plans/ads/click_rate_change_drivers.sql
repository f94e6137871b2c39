WITH counts AS (
    SELECT
        field_name, field_value,
        count(*) FILTER (event = '100' AND pt < '2024-02-26') AS impressions_before,
        count(*) FILTER (event = '101' AND pt < '2024-02-26') AS clicks_before,
        count(*) FILTER (event = '100' AND pt >= '2024-02-26') AS impressions_after,
        count(*) FILTER (event = '101' AND pt >= '2024-02-26') AS clicks_after
    FROM ad_log_archive
    UNPIVOT INCLUDE NULLS (field_value FOR field_name IN (location_id, app_id, provider, ad_id, ad_type, data_source))
    WHERE imei IS NOT NULL AND event IN ('100', '101')
        AND try_cast(pt AS DATE)::VARCHAR = pt AND pt BETWEEN '2024-02-19' AND '2024-03-03'
    GROUP BY field_name, field_value
),
weeks AS (
    SELECT
        *,
        nullif(sum(impressions_before) OVER (PARTITION BY field_name), 0) AS week_before,
        nullif(sum(impressions_after) OVER (PARTITION BY field_name), 0) AS week_after
    FROM counts
)
SELECT
    * EXCLUDE (week_before, week_after),
    CASE
        WHEN impressions_before = 0 OR impressions_after = 0
        THEN clicks_after / week_after - clicks_before / week_before
        ELSE (impressions_after / week_after - impressions_before / week_before)
            * (clicks_before / impressions_before + clicks_after / impressions_after) / 2
    END AS mix_effect,
    CASE
        WHEN mix_effect IS NULL THEN NULL
        WHEN impressions_before = 0 OR impressions_after = 0 THEN 0
        ELSE (clicks_after / impressions_after - clicks_before / impressions_before)
            * (impressions_before / week_before + impressions_after / week_after) / 2
    END AS rate_effect
FROM weeks
