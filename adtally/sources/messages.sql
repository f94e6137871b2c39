-- Each message with its fields, event time and day key.
SELECT * REPLACE (make_timestamp(epoch_us(arrived_at)) AS arrived_at), strftime(event_time, '%Y-%m-%d') AS pt
FROM (SELECT *, read_time(server_time) AS event_time FROM message_fields)
