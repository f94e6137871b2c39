WITH billable AS (
    SELECT uuid, provider, coalesce(app_id, '0') AS app_id, event, value, pt
    FROM ad_log_archive
    WHERE event IN ('100', '101', '803') AND try_cast(pt AS DATE)::VARCHAR = pt
),
billed AS (
    SELECT *, CASE WHEN regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]{1,4})?') THEN value::DECIMAL(38, 4) END AS price
    FROM billable
    QUALIFY coalesce(trim(uuid, '0-'), '') = ''
        OR row_number() OVER (PARTITION BY uuid, provider, app_id, event, value ORDER BY pt) = 1
)
SELECT
    pt[:7] AS billing_month, provider, app_id, count(price) AS priced_events, count(*) - count(price) AS unpriced_events,
    coalesce(sum(price), 0)::DECIMAL(38, 4) AS amount
FROM billed
GROUP BY ALL
