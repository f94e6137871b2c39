WITH seen AS (
    SELECT DISTINCT imei, coalesce(app_id, '0') AS app_id, try_cast(pt AS DATE) AS day
    FROM ad_log_archive
    WHERE imei IS NOT NULL AND try_cast(pt AS DATE)::VARCHAR = pt AND pt <= '2024-03-03'
),
members AS (SELECT *, min(day) OVER (PARTITION BY imei, app_id) AS cohort FROM seen)
SELECT
    app_id, cohort::VARCHAR AS cohort_pt, day_offset, count(DISTINCT imei) AS cohort_size,
    count(*) FILTER (day = cohort + day_offset) AS retained, retained / cohort_size AS retention
FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS day_offset FROM members)
WHERE cohort + day_offset <= DATE '2024-03-03'
GROUP BY app_id, cohort, day_offset
