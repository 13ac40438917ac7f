-- Every exposure is followed forward through the earliest event of each next stage.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), views AS (
    SELECT DISTINCT device, apk, event_time AS began, event_time AS reached
    FROM store
    WHERE event_name = 'detail_exposure' AND event_time IS NOT NULL
), downloads AS (
    SELECT device, apk, began, min(event_time) AS reached
    FROM views c JOIN store USING (device, apk)
    WHERE event_name = 'download' AND event_time BETWEEN c.reached AND began + INTERVAL 24 HOUR
    GROUP BY device, apk, began
), installs AS (
    SELECT device, apk, began, min(event_time) AS reached
    FROM downloads c JOIN store USING (device, apk)
    WHERE event_name = 'install' AND event_time BETWEEN c.reached AND began + INTERVAL 24 HOUR
    GROUP BY device, apk, began
), starts AS (
    SELECT device, apk, began, min(event_time) AS reached
    FROM installs c JOIN store USING (device, apk)
    WHERE event_name = 'app_start' AND event_time BETWEEN c.reached AND began + INTERVAL 24 HOUR
    GROUP BY device, apk, began
)
SELECT apk, count(DISTINCT device) AS exposed,
    (SELECT count(DISTINCT device) FROM downloads s WHERE s.apk = v.apk) AS downloaded,
    (SELECT count(DISTINCT device) FROM installs s WHERE s.apk = v.apk) AS installed,
    (SELECT count(DISTINCT device) FROM starts s WHERE s.apk = v.apk) AS started
FROM views v
GROUP BY apk
