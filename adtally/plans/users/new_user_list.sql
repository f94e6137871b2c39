WITH history AS (SELECT imei, coalesce(app_id, '0') AS app_id FROM ad_log_archive WHERE pt < '2024-03-03'),
debuts AS (
    SELECT imei, coalesce(app_id, '0') AS app_id FROM ad_log_archive WHERE pt = '2024-03-03'
    EXCEPT SELECT imei, app_id FROM history
)
SELECT imei, app_id, NOT EXISTS (SELECT 1 FROM history h WHERE h.imei IS NOT DISTINCT FROM d.imei) AS new_overall
FROM debuts d
