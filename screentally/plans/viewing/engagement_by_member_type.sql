-- Each play is paired with every member type on its device, then counted once per type.
WITH typed AS (
    SELECT DISTINCT c.dt, c.utype, upper(translate(p.mac, ' :', '')) AS device,
        start_time, stop_time, dur
    FROM plays p
    JOIN device_accounts s ON s.dt = p.partition_day
        AND nullif(upper(translate(s.mac, ' :', '')), '') = upper(translate(p.mac, ' :', ''))
    JOIN cohort_days c ON c.dt = s.dt
        AND nullif(upper(translate(c.open_id, ' :', '')), '')
            = upper(translate(s.third_open_id, ' :', ''))
    WHERE partner = 'tencent' AND dur BETWEEN 60 AND 86400
)
SELECT dt, utype, count(DISTINCT device) AS uv, count(*) AS vv, sum(dur)::BIGINT AS dur
FROM typed
GROUP BY dt, utype
