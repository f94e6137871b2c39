SELECT
    partition_no, msg_offset, arrived_at,
    CASE
        WHEN raw_value IS NULL OR octet_length(raw_value) = 0 THEN 'no_value'
        WHEN body IS NULL THEN 'malformed'
        WHEN server_time IS NULL THEN 'missing_time'
        ELSE 'bad_time'
    END AS reason,
    octet_length(raw_value) AS value_bytes
FROM messages
WHERE event_time IS NULL
