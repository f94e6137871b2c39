WITH packed AS (
    SELECT
        target, location_id, app_id, provider, ad_id, ad_type, data_source, pt,
        [event100, event101, event102, event103, event801, event802, event803, event804]::VARCHAR AS counters
    FROM prior_mid_counts
),
cp AS (SELECT * FROM packed WHERE target = 'data_cp_mid_count'),
slices AS (
    SELECT * REPLACE ('data_apk_mid_count' AS target) FROM cp WHERE ad_type = 'apk'
    UNION ALL SELECT * REPLACE ('data_link_mid_count' AS target) FROM cp WHERE ad_type = 'link'
    UNION ALL SELECT * REPLACE ('data_gs_mid_count' AS target) FROM cp WHERE data_source = 'gs'
),
checked AS (SELECT * FROM packed WHERE target IN ('data_apk_mid_count', 'data_link_mid_count', 'data_gs_mid_count'))
SELECT
    target, pt,
    count(*) FILTER (slices.counters = checked.counters) AS equal_rows,
    count(*) FILTER (slices.counters <> checked.counters) AS differing_rows,
    count(*) FILTER (checked.counters IS NULL) AS only_in_cp,
    count(*) FILTER (slices.counters IS NULL) AS only_in_target
FROM slices FULL JOIN checked USING (target, location_id, app_id, provider, ad_id, ad_type, data_source, pt)
GROUP BY ALL
