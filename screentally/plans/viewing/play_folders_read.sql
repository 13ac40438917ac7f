-- The totals that the archive must give, taken from the table itself.
WITH calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-11-15', DATE '2020-01-15', INTERVAL 1 DAY) AS t(moment)
)
SELECT dt, count(partition_day) AS row_count, count(DISTINCT mac) AS devices,
    sum(dur)::BIGINT AS total_dur, min(start_time) AS first_start, max(stop_time) AS last_stop
FROM calendar LEFT JOIN plays ON partition_day = dt
GROUP BY dt
