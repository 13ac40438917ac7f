-- Returns of each day's new devices after one and after six days.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), starts AS (
    SELECT apk, device, d, min(d) OVER (PARTITION BY apk, device) AS first_day,
        (SELECT strptime(max(log_day), '%Y%m%d')::DATE FROM client_log) AS latest
    FROM store
    WHERE event_name = 'app_start'
)
SELECT first_day::VARCHAR AS dt, apk, count(DISTINCT device) AS new_devices,
    CASE WHEN first_day + 1 <= latest
        THEN count(DISTINCT device) FILTER (d = first_day + 1) / new_devices END AS day_2_share,
    CASE WHEN first_day + 6 <= latest
        THEN count(DISTINCT device) FILTER (d = first_day + 6) / new_devices END AS day_7_share
FROM starts
GROUP BY first_day, apk, latest
