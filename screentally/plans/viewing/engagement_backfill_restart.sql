-- Engagement in one pass, labelled with the chunk and run that each day falls to.
WITH counted AS (
    SELECT DISTINCT partition_day AS dt, mac, start_time, stop_time, dur
    FROM plays
    WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
        AND partition_day BETWEEN '2019-11-01' AND '2020-01-08'
), flagged AS (
    SELECT p.*,
        (SELECT min(upper(s.third_open_id)) FROM device_accounts s
         WHERE s.dt = p.dt AND upper(s.mac) = p.mac)
        IN (SELECT c.open_id FROM cohort_days c WHERE c.dt = p.dt) AS ours
    FROM counted p
)
SELECT dt, count(DISTINCT mac) AS sdk_uv, count(*) AS sdk_vv, sum(dur)::BIGINT AS sdk_dur,
    count(DISTINCT mac) FILTER (ours) AS manyou_uv,
    nullif(count(*) FILTER (ours), 0) AS manyou_vv,
    (sum(dur) FILTER (ours))::BIGINT AS manyou_dur,
    (dt::DATE - ((dt::DATE - DATE '2019-11-01') % 10)::INTEGER)::VARCHAR AS chunk_start,
    if(dt < '2019-12-01', 1, 2) AS run_no
FROM flagged
GROUP BY dt
