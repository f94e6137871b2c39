WITH RECURSIVE ids AS (
    SELECT DISTINCT mid, unnest([1, 2, 3, 4]) AS kind, unnest([imei, android_id, gaid, mac]) AS identifier
    FROM ad_log_archive
    WHERE mid <> ''
),
kept AS (SELECT * FROM ids WHERE identifier <> '' QUALIFY count(*) OVER (PARTITION BY kind, identifier) <= 10),
links AS (SELECT DISTINCT a.mid AS a, b.mid AS b FROM kept a JOIN kept b USING (kind, identifier)),
reach AS (
    SELECT mid, mid AS other FROM ids
    UNION SELECT mid, b FROM reach JOIN links ON a = other
),
devices AS (SELECT mid, min(other) AS device_id FROM reach GROUP BY mid),
seen AS (
    SELECT
        pt, imei, device_id,
        min(pt) OVER (PARTITION BY imei) AS user_since, min(pt) OVER (PARTITION BY device_id) AS device_since
    FROM ad_log_archive LEFT JOIN devices USING (mid)
    WHERE pt IS NOT NULL
)
SELECT
    pt,
    count(DISTINCT imei) FILTER (pt = user_since) AS new_user_count,
    count(DISTINCT imei) AS active_user_count,
    count(DISTINCT device_id) FILTER (pt = device_since) AS new_device_count,
    count(DISTINCT device_id) AS active_device_count
FROM seen
GROUP BY pt
