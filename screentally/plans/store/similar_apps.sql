-- Brute force: every two apps are compared on every device.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), installs AS (
    SELECT apk, device, count(*) OVER (PARTITION BY apk) AS audience
    FROM (SELECT DISTINCT apk, device FROM store WHERE event_name = 'install')
), pairs AS (
    SELECT a.apk, b.apk AS other_apk, count(*) AS shared_devices,
        count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM installs a JOIN installs b ON a.device = b.device AND a.apk <> b.apk
    GROUP BY a.apk, b.apk, a.audience, b.audience
)
SELECT apk,
    (row_number() OVER (PARTITION BY apk ORDER BY similarity DESC, other_apk))::INTEGER AS place,
    other_apk, shared_devices, similarity
FROM pairs
QUALIFY place <= 5
