-- Each archived row with its event time.
SELECT *, read_time(server_time) AS event_time FROM ad_log_archive
