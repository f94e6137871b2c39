WITH billable AS (
    SELECT uuid, zone_id, coalesce(app_id, '0') AS app_id, event, value, pt
    FROM ad_log_archive
    WHERE event IN ('100', '101', '803') AND try_cast(pt AS DATE)::VARCHAR = pt
),
billed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]{1,4})?') THEN value::DECIMAL(38, 4) END AS price
    FROM billable
    QUALIFY coalesce(trim(uuid, '0-'), '') = ''
        OR row_number() OVER (PARTITION BY uuid, zone_id, app_id, event, value ORDER BY pt) = 1
)
SELECT
    app_id, zone_id, pt,
    count(*) FILTER (event = '100') AS impressions,
    count(*) FILTER (event = '101') AS clicks,
    count(*) FILTER (event = '803') AS installs,
    coalesce(sum(price), 0)::DECIMAL(38, 4) AS amount,
    amount::DOUBLE * 1000 / nullif(impressions, 0) AS amount_per_mille
FROM billed
GROUP BY app_id, zone_id, pt
