-- The member table, built from all loads at once.
SELECT open_id, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS member_days,
    min(CASE WHEN dt <= '2019-11-30' THEN 1 WHEN dt >= '2019-12-19' THEN 2 ELSE 3 END) AS first_load
FROM cohort_days
WHERE open_id IS NOT NULL
GROUP BY open_id
