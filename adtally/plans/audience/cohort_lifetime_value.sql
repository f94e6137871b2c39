WITH own AS (
    SELECT imei, coalesce(app_id, '0') AS app_id, try_cast(pt AS DATE) AS day, uuid, event, value
    FROM ad_log_archive
    WHERE imei IN (FROM single_handsets) AND try_cast(pt AS DATE)::VARCHAR = pt AND pt <= '2024-03-03'
),
priced AS (
    SELECT
        *,
        min(day) OVER (PARTITION BY imei, app_id) AS cohort,
        CASE WHEN event IN ('100', '101', '803') AND regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]{1,4})?') AND (
            coalesce(trim(uuid, '0-'), '') = ''
            OR row_number() OVER (PARTITION BY uuid, imei, app_id, event, value ORDER BY day) = 1
        ) THEN value::DECIMAL(38, 4) ELSE 0 END AS price
    FROM own
)
SELECT
    app_id, cohort::VARCHAR AS cohort_pt, day_offset, count(DISTINCT imei) AS cohort_size,
    (sum(price) FILTER (day <= cohort + day_offset))::DECIMAL(38, 4) AS amount,
    amount::DOUBLE / cohort_size AS amount_per_user
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30]) AS day_offset FROM priced)
WHERE cohort + day_offset <= DATE '2024-03-03'
GROUP BY app_id, cohort, day_offset
