WITH RECURSIVE steps AS (
    SELECT imei, ad_id, event_time, list_position(['100', '101', '801', '802', '803', '804'], event) AS stage
    FROM log_rows
    WHERE ad_type = 'apk' AND imei IS NOT NULL AND ad_id IS NOT NULL AND event_time IS NOT NULL
),
reached AS (
    SELECT imei, ad_id, stage, min(event_time) AS since FROM steps WHERE stage = 1 GROUP BY ALL
    UNION ALL
    SELECT s.imei, s.ad_id, s.stage, min(s.event_time)
    FROM reached r JOIN steps s ON s.imei = r.imei AND s.ad_id = r.ad_id AND s.stage = r.stage + 1
    WHERE s.event_time >= r.since
    GROUP BY ALL
)
SELECT
    ad_id, count(*) FILTER (stage = 1) AS shown, count(*) FILTER (stage = 2) AS clicked,
    count(*) FILTER (stage = 3) AS download_begun, count(*) FILTER (stage = 4) AS download_done,
    count(*) FILTER (stage = 5) AS installed, count(*) FILTER (stage = 6) AS launched
FROM reached
GROUP BY ad_id
