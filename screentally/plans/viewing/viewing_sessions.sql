-- Sessions from one window over each device's whole history.
WITH timed AS (
    SELECT DISTINCT upper(mac) AS device, start_time, dur, start_time + to_seconds(dur) AS end_time
    FROM plays
    WHERE mac <> '' AND start_time IS NOT NULL AND dur BETWEEN 60 AND 86400
), ordered AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY device ORDER BY start_time, dur
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM timed
), numbered AS (
    SELECT *, count(*) FILTER (start_time > reached + INTERVAL 1800 SECOND)
        OVER (PARTITION BY device ORDER BY start_time, dur) AS session_no
    FROM ordered
)
SELECT device AS mac, min(start_time) AS session_start, max(end_time) AS session_end,
    count(*) AS vv, sum(dur)::BIGINT AS dur,
    (sum(greatest(0, epoch_us(end_time) - epoch_us(greatest(start_time, reached))))
        // 1000000)::BIGINT AS covered_seconds
FROM numbered
GROUP BY device, session_no
