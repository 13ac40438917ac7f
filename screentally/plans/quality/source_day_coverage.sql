-- Every source is looked up on every day.
WITH calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-11-01', DATE '2020-01-12', INTERVAL 1 DAY) AS t(moment)
), uploads(source, dt, id) AS (
    SELECT 'plays', partition_day, mac FROM plays
    UNION ALL SELECT 'device_accounts', dt, third_open_id FROM device_accounts
    UNION ALL SELECT 'cohort_days', dt, open_id FROM cohort_days
    UNION ALL SELECT 'client_log', strptime(log_day, '%Y%m%d')::DATE::VARCHAR, mac FROM client_log
    UNION ALL SELECT 'app_info', snapshot_day, appname FROM app_info
), expected AS (
    SELECT unnest(['plays', 'device_accounts', 'cohort_days', 'client_log', 'app_info']) AS source, dt
    FROM calendar
)
SELECT e.source, e.dt, count(u.dt) AS row_count, count(u.dt) - count(nullif(id, '')) AS blank_ids,
    CASE WHEN row_count = 0 THEN 'missing' WHEN row_count = blank_ids THEN 'no_ids' ELSE 'ok' END
        AS status
FROM expected e LEFT JOIN uploads u USING (source, dt)
GROUP BY e.source, e.dt
