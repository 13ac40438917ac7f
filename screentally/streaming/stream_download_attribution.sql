-- Each download with the best of all views in the half hour before it.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        payload['page'] AS page,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), views AS (
    SELECT * FROM store WHERE event_name = 'detail_exposure'
)
SELECT s.device AS mac, s.apk, s.event_time AS download_time, v.event_time AS exposure_time, v.page
FROM store s LEFT JOIN views v ON v.device = s.device AND v.apk = s.apk
    AND v.event_time BETWEEN s.event_time - INTERVAL 30 MINUTE AND s.event_time
WHERE s.event_name = 'download' AND s.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY s.device, s.apk, s.event_time ORDER BY v.event_time DESC, v.page NULLS LAST) = 1
