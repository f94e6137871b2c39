SELECT
    CASE WHEN json_type(body, '$.time') IN ('BIGINT', 'UBIGINT') THEN try_cast(time AS BIGINT) END AS time,
    proversion, reporttag, mac, channel, ad_type, android_id, provider, model, gaid, os_version, event, imei,
    mid, packagename, brand, oper, location_id, modver, language, resolution, sdk_version, apn, app_id, ad_id,
    server_time, platform, vendor, value, data_source, click_effect, description, zone_id, uuid,
    CASE WHEN json_type(body, '$.intever') IN ('BIGINT', 'UBIGINT') THEN try_cast(intever AS INTEGER) END AS intever,
    pt
FROM messages
