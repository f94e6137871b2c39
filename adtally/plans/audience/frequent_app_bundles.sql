WITH RECURSIVE owned AS (
    SELECT DISTINCT imei, app_id FROM ad_log_archive WHERE imei IS NOT NULL AND app_id IS NOT NULL
),
everyone AS (SELECT count(DISTINCT imei) AS n FROM owned),
bundles AS (
    SELECT imei, [app_id] AS apps FROM owned
    UNION ALL
    SELECT imei, list_append(bundles.apps, app_id)
    FROM bundles JOIN owned USING (imei)
    WHERE app_id > bundles.apps[-1] AND len(bundles.apps) < 5
    QUALIFY 500 * count(*) OVER (PARTITION BY bundles.apps, app_id) >= (SELECT greatest(n, 500 * 3) FROM everyone)
)
SELECT apps, len(apps)::INTEGER AS bundle_size, count(*) AS users, count(*) / (SELECT n FROM everyone) AS support
FROM bundles
WHERE len(apps) > 1
GROUP BY apps
