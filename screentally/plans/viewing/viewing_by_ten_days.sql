-- Each period gathers its plays with a range join.
WITH counted AS (
    SELECT DISTINCT partition_day AS dt, mac, start_time, stop_time, dur
    FROM plays
    WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
), calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-10-18', DATE '2020-01-08', INTERVAL 10 DAY) AS t(moment)
)
SELECT d::VARCHAR AS period_start, (d + 9)::VARCHAR AS period_end,
    count(DISTINCT p.dt) AS play_days, count(DISTINCT mac) AS uv,
    count(p.dt) AS vv, sum(dur)::BIGINT AS dur
FROM calendar LEFT JOIN counted p ON p.dt::DATE BETWEEN d AND d + 9
GROUP BY d
