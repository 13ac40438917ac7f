-- A cube over plays that were each tested against the cohort.
WITH counted AS (
    SELECT DISTINCT partition_day AS dt, left(partition_day, 7) AS month_id,
        mac, start_time, stop_time, dur, partner
    FROM plays
    WHERE dur BETWEEN 60 AND 86400
), flagged AS (
    SELECT p.*,
        (SELECT min(upper(s.third_open_id)) FROM device_accounts s
         WHERE s.dt = p.dt AND upper(s.mac) = p.mac)
        IN (SELECT c.open_id FROM cohort_days c WHERE c.dt = p.dt) AS ours
    FROM counted p
)
SELECT ['month_partner', 'month', 'partner', 'all'][grouping(month_id, partner) + 1] AS grain,
    month_id, partner,
    count(DISTINCT mac) AS all_uv, count(*) AS all_vv, sum(dur)::BIGINT AS all_dur,
    count(DISTINCT mac) FILTER (ours) AS cohort_uv,
    nullif(count(*) FILTER (ours), 0) AS cohort_vv,
    (sum(dur) FILTER (ours))::BIGINT AS cohort_dur
FROM flagged
GROUP BY CUBE (month_id, partner)
HAVING count(*) > 0
