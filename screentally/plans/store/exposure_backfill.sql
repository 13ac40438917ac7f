-- Daily views, each with the best of all earlier listings of its package.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND event_name = 'detail_exposure' AND apk <> ''
), daily AS (
    SELECT d::VARCHAR AS dt, apk, count(*) AS show_pv, count(DISTINCT device) AS show_uv
    FROM store
    GROUP BY ALL
)
SELECT daily.*, snapshot_day AS listed_dt, parent_name
FROM daily LEFT JOIN app_info ON upper(appname) = apk AND snapshot_day <= dt
QUALIFY row_number() OVER (
    PARTITION BY dt, apk ORDER BY snapshot_day DESC, parent_name NULLS LAST) = 1
