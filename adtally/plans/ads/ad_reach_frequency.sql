WITH shown AS (
    SELECT ad_id, imei, pt
    FROM ad_log_archive
    WHERE event = '100' AND imei IS NOT NULL AND ad_id IS NOT NULL AND pt IS NOT NULL
)
SELECT
    d.ad_id, d.pt, count(*) FILTER (s.pt = d.pt) AS impressions, count(DISTINCT imei) FILTER (s.pt = d.pt) AS daily_reach,
    count(DISTINCT imei) AS total_reach, count(*) / count(DISTINCT imei) AS frequency
FROM (SELECT DISTINCT ad_id, pt FROM shown) d JOIN shown s ON s.ad_id = d.ad_id AND s.pt <= d.pt
GROUP BY d.ad_id, d.pt
