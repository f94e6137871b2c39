WITH fields AS (
    SELECT pt, 'time' AS field_name, time AS content, try_cast(time AS BIGINT) AS fitting FROM ad_log_archive
    UNION ALL
    SELECT pt, 'intever', intever, try_cast(intever AS INTEGER) FROM ad_log_archive
)
SELECT
    pt, field_name, count(*) AS row_count, count(number) AS converted, count(content) - count(number) AS rejected,
    min(number) AS min_value, max(number) AS max_value, sum(number)::DECIMAL(38, 0) AS value_sum
FROM (SELECT *, CASE WHEN regexp_full_match(content, '-?[0-9]+') THEN fitting END AS number FROM fields)
GROUP BY pt, field_name
