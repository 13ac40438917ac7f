-- One aggregate per source, joined to the day's games.
WITH store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND event_name = 'detail_exposure' AND log_day = '20200101'
), games AS (
    SELECT DISTINCT app_id, upper(appname) AS apk
    FROM app_info
    WHERE snapshot_day = '2020-01-01' AND parent_name = '游戏' AND appname IS NOT NULL
), views AS (
    SELECT apk, count(*) AS shown, count(DISTINCT device) AS viewers FROM store GROUP BY apk
), downloads AS (
    SELECT apk, sum(download_num)::BIGINT AS download_num, sum(install_num)::BIGINT AS install_num,
        sum(start_num)::BIGINT AS start_num
    FROM (SELECT DISTINCT * FROM app_download_days) JOIN games USING (app_id)
    WHERE start_date = '2020-01-01'
    GROUP BY apk
), users AS (
    SELECT upper(appname) AS apk, max(accumulated_user) AS accumulated_user,
        max(new_user) AS new_user, max(active_user) AS active_user
    FROM app_user_days
    WHERE start_dt = '2020-01-01'
    GROUP BY ALL
), retention AS (
    SELECT upper(appname) AS apk, max(re_2) AS re_2, max(re_7) AS re_7
    FROM app_retention_days
    WHERE dt = '2020-01-01'
    GROUP BY ALL
), revenue AS (
    SELECT apk, sum(order_success)::BIGINT AS order_success,
        sum(actual_amount_success)::DECIMAL(28, 2) AS actual_amount_success
    FROM (SELECT DISTINCT * FROM app_revenue_days) JOIN games ON app_id = app_code
    WHERE update_date = '2020-01-01' AND app_type_code = '游戏'
    GROUP BY apk
)
SELECT apk, coalesce(shown, 0) AS show_pv, coalesce(viewers, 0) AS show_uv,
    download_num, install_num, start_num, accumulated_user, new_user, active_user, re_2, re_7,
    order_success, actual_amount_success
FROM (SELECT DISTINCT apk FROM games)
LEFT JOIN views USING (apk)
LEFT JOIN downloads USING (apk)
LEFT JOIN users USING (apk)
LEFT JOIN retention USING (apk)
LEFT JOIN revenue USING (apk)
