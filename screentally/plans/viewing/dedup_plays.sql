-- The main partner's distinct plays with their copies.
SELECT partition_day AS dt, mac, start_time, stop_time, dur, count(*) AS copies
FROM plays
WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
GROUP BY ALL
