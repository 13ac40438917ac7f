-- Moves from one window over each device's whole history, then 160 steps of PageRank.
WITH RECURSIVE store AS (
    SELECT strptime(log_day, '%Y%m%d')::DATE AS d, event_name, event_time,
        upper(mac) AS device, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND device <> '' AND apk <> ''
), views AS (
    SELECT DISTINCT device, event_time, apk
    FROM store
    WHERE event_name = 'detail_exposure' AND event_time IS NOT NULL
), moves AS (
    SELECT apk AS src, lead(apk) OVER w AS dst
    FROM views
    WINDOW w AS (PARTITION BY device ORDER BY event_time, apk)
    QUALIFY src <> dst AND lead(event_time) OVER w <= event_time + INTERVAL 1800 SECOND
), apps AS (
    SELECT apk,
        (SELECT count(*) FROM moves WHERE dst = apk) AS moves_in,
        (SELECT count(*) FROM moves WHERE src = apk) AS moves_out
    FROM (SELECT DISTINCT apk FROM views)
), edges AS MATERIALIZED (
    SELECT src, dst, count(*) / any_value(moves_out) AS portion
    FROM moves JOIN apps ON apk = src
    GROUP BY src, dst
    UNION ALL
    SELECT apk, apk, 0 FROM apps
), ranks(step, apk, score) AS (
    SELECT 0, apk, 1 / count(*) OVER () FROM apps
    UNION ALL
    SELECT step + 1, dst, inflow + (1 - sum(inflow) OVER ()) / count(*) OVER ()
    FROM (
        SELECT step, dst, 0.85 * sum(score * portion) AS inflow
        FROM ranks JOIN edges ON src = apk
        WHERE step < 160
        GROUP BY step, dst
    )
)
SELECT apk, moves_in, moves_out, score FROM apps JOIN ranks USING (apk) WHERE step = 160
