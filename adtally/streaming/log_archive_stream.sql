SELECT
    proversion, reporttag, mac, channel, ad_type, android_id, provider, model, gaid, os_version, event, imei,
    mid, packagename, brand, oper, location_id, modver, language, resolution, sdk_version, apn, app_id, ad_id,
    time, server_time, platform, vendor, value, data_source, intever, click_effect, description, zone_id,
    uuid, pt
FROM messages
