-- Weekly charts by distinct viewing devices.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), viewers AS (
    SELECT DISTINCT date_trunc('week', d)::DATE AS week_start, parent_name, apk, device
    FROM store JOIN app_info ON upper(appname) = apk
    WHERE event_name = 'detail_exposure' AND snapshot_day = '2020-01-01' AND parent_name IS NOT NULL
)
SELECT week_start, parent_name,
    (row_number() OVER (
        PARTITION BY week_start, parent_name ORDER BY count(*) DESC, apk))::INTEGER AS place,
    apk, count(*) AS show_uv,
    count(*) / (SELECT count(DISTINCT device) FROM viewers w
                WHERE w.week_start = v.week_start AND w.parent_name = v.parent_name) AS audience_share
FROM viewers v
GROUP BY week_start, parent_name, apk
QUALIFY place <= 10
