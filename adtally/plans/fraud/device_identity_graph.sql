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
)
SELECT mid, min(other) AS device_id, count(DISTINCT other) AS device_mids FROM reach GROUP BY mid
