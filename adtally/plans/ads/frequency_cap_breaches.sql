WITH loads AS (
    SELECT
        imei, ad_id, event_time,
        count(*) OVER (
            PARTITION BY imei, ad_id ORDER BY epoch_us(event_time) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
        ) AS recent
    FROM log_rows
    WHERE event = '100' AND imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT
    imei, ad_id, count(*) AS impressions, count(*) FILTER (recent > 5) AS over_cap, max(recent) AS peak_load,
    min(event_time) FILTER (recent > 5) AS first_breach_at
FROM loads
GROUP BY ALL
HAVING peak_load > 5
