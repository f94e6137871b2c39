WITH moments AS (
    SELECT DISTINCT imei, ad_id, event, event_time
    FROM log_rows
    WHERE imei IN (FROM single_handsets) AND ad_id IS NOT NULL AND event_time IS NOT NULL
),
shown AS (
    SELECT *, row_number() OVER viewer AS place, lead(event_time) OVER viewer AS next_time
    FROM moments
    WHERE event = '100'
    WINDOW viewer AS (PARTITION BY imei, ad_id ORDER BY event_time)
),
judged AS (
    SELECT ad_id, least(place, 10)::INT AS exposure, EXISTS (
        FROM moments click
        WHERE click.event = '101' AND click.imei = shown.imei AND click.ad_id = shown.ad_id
            AND click.event_time >= shown.event_time AND click.event_time < coalesce(next_time, 'infinity')
    ) AS was_clicked
    FROM shown
)
SELECT
    ad_id, exposure, count(*) AS impressions, count(*) FILTER (was_clicked) AS clicked,
    clicked / impressions AS click_rate
FROM judged
GROUP BY ad_id, exposure
