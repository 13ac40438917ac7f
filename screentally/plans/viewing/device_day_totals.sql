-- Plays and watch time per device and day.
WITH counted AS (
    SELECT DISTINCT partition_day AS dt, mac, start_time, stop_time, dur
    FROM plays
    WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
)
SELECT dt, mac, count(*) AS vv, sum(dur)::BIGINT AS dur FROM counted GROUP BY ALL
