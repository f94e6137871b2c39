WITH daily AS (
    SELECT provider, pt, count(*) AS n
    FROM ad_log_archive
    WHERE event = '100' AND imei IS NOT NULL AND provider IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT provider, (DATE '2024-01-29' + unnest(range(35))::INTEGER)::VARCHAR AS pt
    FROM (SELECT DISTINCT provider FROM daily)
),
series AS (
    SELECT
        provider, pt, coalesce(n, 0) AS impressions,
        median(coalesce(n, 0)) OVER (PARTITION BY provider ORDER BY pt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)::BIGINT
            AS baseline
    FROM calendar LEFT JOIN daily USING (provider, pt)
)
SELECT
    *,
    CASE
        WHEN baseline < 10 THEN 'too_small'
        WHEN 3 * impressions < baseline THEN 'drop'
        WHEN impressions > 3 * baseline THEN 'spike'
        ELSE 'normal'
    END AS verdict
FROM series
WHERE pt >= '2024-02-05'
