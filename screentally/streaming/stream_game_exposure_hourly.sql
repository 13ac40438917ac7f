-- Timely views of games by hour, once the whole log has arrived.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND event_name = 'detail_exposure'
)
SELECT date_trunc('hour', event_time) AS hour_start, apk,
    count(*) AS show_pv, count(DISTINCT device) AS show_uv
FROM store
WHERE event_time::DATE IN (d, d - 1) AND apk IN (
    SELECT upper(appname) FROM app_info WHERE snapshot_day = '2020-01-01' AND parent_name = '游戏')
GROUP BY ALL
