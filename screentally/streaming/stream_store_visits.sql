-- Visits from one window over each device's whole history.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND event_time IS NOT NULL
), ordered AS (
    SELECT *, lag(event_time) OVER (PARTITION BY device ORDER BY event_time) AS previous
    FROM (SELECT DISTINCT device, event_time, event_name, apk FROM store)
), numbered AS (
    SELECT *, count(*) FILTER (event_time > previous + INTERVAL 30 MINUTE)
        OVER (PARTITION BY device ORDER BY event_time) AS visit_no
    FROM ordered
)
SELECT device AS mac, min(event_time) AS visit_start, max(event_time) AS visit_end,
    count(*) AS event_count,
    count(*) FILTER (event_name = 'detail_exposure') AS exposures,
    count(*) FILTER (event_name = 'download') AS downloads
FROM numbered
GROUP BY device, visit_no
