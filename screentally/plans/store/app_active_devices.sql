-- Each app's devices, recounted for each day from all starts up to it.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), carried AS (
    SELECT apk, device, d,
        unnest(generate_series(d, DATE '2020-01-12', INTERVAL 1 DAY))::DATE AS reported
    FROM store
    WHERE event_name = 'app_start'
)
SELECT reported::VARCHAR AS dt, apk,
    count(DISTINCT device) AS accumulated_devices,
    count(DISTINCT device) - count(DISTINCT device) FILTER (d < reported) AS new_devices,
    count(DISTINCT device) FILTER (d = reported) AS active_devices,
    active_devices / accumulated_devices AS active_share
FROM carried
GROUP BY reported, apk
