WITH priced AS (
    SELECT pt, provider, ad_id, event, uuid, try_cast(value AS DECIMAL(38, 4)) AS price
    FROM messages
    WHERE pt IS NOT NULL AND event IN ('100', '101', '803') AND regexp_full_match(value, '-?[0-9]{1,12}(\.[0-9]{1,4})?')
    QUALIFY coalesce(trim(uuid, '0-'), '') = ''
        OR row_number() OVER (PARTITION BY pt, provider, ad_id, event, uuid, price) = 1
)
SELECT pt, provider, ad_id, count(*) AS priced_events, sum(price)::DECIMAL(38, 4) AS amount FROM priced GROUP BY ALL
