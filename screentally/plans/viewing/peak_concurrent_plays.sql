-- Each play is cut into its clock hours, and each hour is swept on its own.
WITH timed AS (
    SELECT DISTINCT partner, mac, start_time, start_time + to_seconds(dur) AS end_time
    FROM plays
    WHERE start_time IS NOT NULL AND dur BETWEEN 60 AND 86400
), pieces AS (
    SELECT *, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour_start
    FROM timed
), steps AS (
    SELECT partner, hour_start, greatest(start_time, hour_start) AS moment, 1 AS step,
        start_time >= hour_start AS is_start
    FROM pieces
    UNION ALL
    SELECT partner, hour_start, end_time, -1, false FROM pieces
), levels AS (
    SELECT *, sum(step) OVER (PARTITION BY partner, hour_start ORDER BY moment) AS running FROM steps
)
SELECT partner, hour_start, count(*) FILTER (is_start) AS started, max(running)::BIGINT AS peak
FROM levels
GROUP BY partner, hour_start
