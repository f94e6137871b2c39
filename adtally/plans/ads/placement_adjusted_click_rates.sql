WITH RECURSIVE cells AS (
    SELECT ad_id, location_id, count(*) FILTER (event = '100') AS shown, count(*) FILTER (event = '101') AS clicked
    FROM ad_log_archive
    WHERE imei IS NOT NULL AND ad_id IS NOT NULL AND location_id IS NOT NULL
    GROUP BY ALL
    HAVING shown > 0
),
-- After an odd step a cell's weight is its ad's rate, after an even one its location's factor.
fit AS (
    SELECT *, 0 AS step, 1::DOUBLE AS weight FROM cells
    UNION ALL
    SELECT
        ad_id, location_id, shown, clicked, step + 1,
        coalesce(sum(clicked) OVER w / nullif(sum(shown * weight) OVER w, 0), 0)
    FROM fit
    WHERE step < 39
    WINDOW w AS (PARTITION BY CASE WHEN step % 2 = 0 THEN ad_id ELSE location_id END)
)
SELECT ad_id, sum(shown)::BIGINT AS impressions, sum(clicked)::BIGINT AS clicks, max(weight) AS adjusted_rate
FROM fit
WHERE step = 39
GROUP BY ad_id
