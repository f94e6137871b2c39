WITH charges AS (
    SELECT ad_id, event_time::DATE::VARCHAR AS pt, value::DECIMAL(38, 4) AS price, arrived_at, partition_no, msg_offset
    FROM messages
    WHERE event IN ('100', '101', '803') AND event_time IS NOT NULL
        AND regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]{1,4})?')
    QUALIFY coalesce(trim(uuid, '0-'), '') = '' OR row_number() OVER (
        PARTITION BY ad_id, event_time::DATE, event, value, uuid ORDER BY arrived_at, partition_no, msg_offset
    ) = 1
),
running AS (
    SELECT
        *,
        sum(price) OVER (PARTITION BY ad_id, pt ORDER BY arrived_at, partition_no, msg_offset) AS spend_at_alert,
        sum(price) OVER (PARTITION BY ad_id, pt) AS spend
    FROM charges
)
SELECT ad_id, pt, budget, arrived_at AS raised_at, spend_at_alert, spend
FROM running JOIN ad_budgets USING (ad_id, pt)
WHERE spend_at_alert > budget
QUALIFY row_number() OVER (PARTITION BY ad_id, pt ORDER BY arrived_at, partition_no, msg_offset) = 1
