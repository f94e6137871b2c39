-- Each message with its top-level JSON members as text. body is null unless the value is one JSON object.
SELECT
    partition_no, msg_offset, arrived_at, raw_value, body,
    body ->> '$.proversion' AS proversion,
    body ->> '$.reportTag' AS reporttag,
    body ->> '$.mac' AS mac,
    body ->> '$.channel' AS channel,
    body ->> '$.ad_type' AS ad_type,
    body ->> '$.android_id' AS android_id,
    body ->> '$.provider' AS provider,
    body ->> '$.model' AS model,
    body ->> '$.gaid' AS gaid,
    body ->> '$.os_version' AS os_version,
    body ->> '$.event' AS event,
    body ->> '$.imei' AS imei,
    body ->> '$.mid' AS mid,
    body ->> '$.packageName' AS packagename,
    body ->> '$.brand' AS brand,
    body ->> '$.oper' AS oper,
    body ->> '$.location_id' AS location_id,
    body ->> '$.modver' AS modver,
    body ->> '$.language' AS language,
    body ->> '$.resolution' AS resolution,
    body ->> '$.sdk_version' AS sdk_version,
    body ->> '$.apn' AS apn,
    body ->> '$.app_id' AS app_id,
    body ->> '$.ad_id' AS ad_id,
    body ->> '$.time' AS time,
    body ->> '$.server_time' AS server_time,
    body ->> '$.platform' AS platform,
    body ->> '$.vendor' AS vendor,
    body ->> '$.value' AS value,
    body ->> '$.data_source' AS data_source,
    body ->> '$.intever' AS intever,
    body ->> '$.click_effect' AS click_effect,
    body ->> '$.description' AS description,
    body ->> '$.zone_id' AS zone_id,
    body ->> '$.uuid' AS uuid,
    body ->> '$.create_time' AS create_time
FROM (
    SELECT *, CASE WHEN json_valid(decoded) THEN CASE WHEN json_type(decoded) = 'OBJECT' THEN decoded END END AS body
    FROM (SELECT partition_no, msg_offset, arrived_at, value AS raw_value, try(decode(value)) AS decoded FROM ad_log_topic)
)
