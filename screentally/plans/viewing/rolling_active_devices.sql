-- Each day recounts the devices of its 30 days.
WITH calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-11-01', DATE '2020-01-12', INTERVAL 1 DAY) AS t(moment)
), active AS (
    SELECT DISTINCT partition_day::DATE AS seen, upper(mac) AS device
    FROM plays
    WHERE mac <> '' AND dur BETWEEN 60 AND 86400
)
SELECT dt,
    count(DISTINCT device) FILTER (seen = d) AS uv_1,
    count(DISTINCT device) FILTER (seen > d - 7) AS uv_7,
    count(DISTINCT device) AS uv_30,
    uv_1 / nullif(uv_30, 0) AS stickiness
FROM calendar LEFT JOIN active ON seen BETWEEN d - 29 AND d
GROUP BY dt
