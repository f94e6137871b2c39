WITH spelled AS (
    SELECT
        sdk_version,
        unnest(['location_id', 'app_id', 'provider', 'ad_id', 'ad_type', 'data_source', 'event']) AS field_name,
        unnest([location_id, app_id, provider, ad_id, ad_type, data_source, event]) AS spelling
    FROM ad_log_archive
),
usual AS (
    SELECT
        field_name, spelling,
        first(spelling) OVER (PARTITION BY field_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
            AS usual_spelling
    FROM spelled
    GROUP BY field_name, spelling
)
SELECT field_name, spelling, usual_spelling, sdk_version, count(*) AS row_count
FROM spelled JOIN usual USING (field_name, spelling)
WHERE spelling <> usual_spelling
GROUP BY ALL
