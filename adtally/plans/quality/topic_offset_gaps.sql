SELECT
    partition_no, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - lag(msg_offset) OVER w - 1 AS missing, lag(arrived_at) OVER w AS before_at, arrived_at AS after_at
FROM messages
WINDOW w AS (PARTITION BY partition_no ORDER BY msg_offset)
QUALIFY missing > 0
