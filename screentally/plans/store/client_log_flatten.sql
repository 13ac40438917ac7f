-- Each store event once, on the day it first arrived.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        payload['app_name'] AS app,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore'
)
SELECT min(d)::VARCHAR AS dt, device AS mac, event_name, event_time, app, apk, count(*) AS copies
FROM store
GROUP BY device, event_name, event_time, app, apk
