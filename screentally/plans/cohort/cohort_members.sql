-- Each day's distinct cohort ids.
SELECT dt, open_id FROM cohort_days WHERE dt BETWEEN '2019-03-20' AND '2020-01-12' GROUP BY ALL
