-- Each rightly timed play once, under the day it began.
WITH watched AS (
    SELECT start_time::DATE::VARCHAR AS dt, upper(mac) AS device, start_time, dur AS seconds,
        min(partition_day) AS arrival
    FROM plays
    WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
        AND start_time::DATE BETWEEN DATE '1971-01-01' AND partition_day::DATE
    GROUP BY ALL
)
SELECT dt, count(DISTINCT device) AS uv, count(*) AS vv, sum(seconds)::BIGINT AS dur,
    count(*) FILTER (arrival > dt) AS late_vv,
    sum(if(arrival > dt, seconds, 0))::BIGINT AS late_dur,
    max(arrival) AS last_arrival
FROM watched
GROUP BY dt
