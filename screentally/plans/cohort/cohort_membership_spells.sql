-- Spells, found as days with the same difference between date and position.
WITH held AS (
    SELECT DISTINCT open_id, dt::DATE AS d FROM cohort_days WHERE open_id IS NOT NULL
), numbered AS (
    SELECT *, d - (row_number() OVER (PARTITION BY open_id ORDER BY d))::INTEGER AS spell FROM held
), spells AS (
    SELECT open_id, min(d) AS first_day, max(d) AS last_day, count(*) AS n
    FROM numbered
    GROUP BY open_id, spell
)
SELECT open_id, first_day::VARCHAR AS first_dt, last_day::VARCHAR AS last_dt,
    n::INTEGER AS spell_days,
    (row_number() OVER w)::INTEGER AS spell_no,
    (first_day - lag(last_day) OVER w - 1)::INTEGER AS days_away
FROM spells
WINDOW w AS (PARTITION BY open_id ORDER BY first_day)
