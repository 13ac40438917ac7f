-- Reach on every day with rows, once all rows have arrived.
SELECT c.dt,
    count(DISTINCT open_id) - count(DISTINCT open_id) FILTER (m.dt < c.dt) AS new_members,
    count(DISTINCT open_id) AS cnt
FROM (SELECT DISTINCT dt FROM cohort_days) c JOIN cohort_days m ON m.dt <= c.dt
GROUP BY c.dt
