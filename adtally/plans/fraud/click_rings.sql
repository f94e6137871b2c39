WITH RECURSIVE moments AS (
    SELECT DISTINCT imei, ad_id, date_trunc('minute', event_time) AS minute_start
    FROM log_rows
    WHERE event = '101' AND trim(imei, '0') <> ''
),
links AS (
    SELECT a.imei AS a, b.imei AS b
    FROM moments a JOIN moments b USING (ad_id, minute_start)
    WHERE a.imei <> b.imei
    GROUP BY ALL
    HAVING count(DISTINCT ad_id) >= 3
),
reach AS (
    SELECT a AS imei, a AS other FROM links
    UNION SELECT imei, b FROM reach JOIN links ON a = other
)
SELECT
    imei, min(other) AS ring_id, count(DISTINCT other) AS ring_size,
    (SELECT count(*) FROM links WHERE a = imei) AS partners
FROM reach
GROUP BY imei
HAVING ring_size >= 3
