WITH ads AS (
    SELECT
        coalesce(app_id, '0') AS app_id, pt, ad_id,
        count(*) FILTER (event = '100') AS impressions, count(*) FILTER (event = '101') AS clicks
    FROM ad_log_archive
    WHERE imei IS NOT NULL AND ad_id IS NOT NULL AND pt IS NOT NULL
    GROUP BY ALL
)
SELECT
    app_id, pt, row_number() OVER (PARTITION BY app_id, pt ORDER BY clicks DESC, impressions, ad_id)::INTEGER AS ad_rank,
    ad_id, impressions, clicks, clicks / sum(clicks) OVER (PARTITION BY app_id, pt) AS click_share
FROM ads
WHERE clicks > 0
QUALIFY ad_rank <= 5
