WITH members AS (
    SELECT arrived_at, member.key AS field_name, member.type AS kind FROM messages, json_each(body) member
),
archived AS (
    SELECT replace(replace(column_name, 'reporttag', 'reportTag'), 'packagename', 'packageName') AS field_name
    FROM (DESCRIBE ad_log_archive)
    WHERE column_name <> 'pt'
)
SELECT
    field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END
        AS json_type,
    field_name IN (SELECT field_name FROM archived) AS declared,
    count(*) AS messages, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM members
GROUP BY 1, 2, 3
