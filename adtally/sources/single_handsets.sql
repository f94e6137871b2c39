SELECT imei
FROM ad_log_archive
WHERE trim(imei, '0') <> ''
GROUP BY imei
HAVING count(DISTINCT nullif(model, '')) < 3
