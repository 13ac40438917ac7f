-- A verdict for every single record, counted by day.
WITH judged AS (
    SELECT partition_day AS dt, CASE
        WHEN mac IS NULL OR NOT regexp_full_match(mac, '[0-9A-Fa-f]{12}') THEN 'bad_mac'
        WHEN start_time IS NULL OR stop_time IS NULL OR stop_time < start_time THEN 'bad_time'
        WHEN dur IS NULL OR dur < 60 OR dur > 86400 THEN 'bad_dur'
        WHEN row_number() OVER (PARTITION BY partition_day, mac, start_time, stop_time, dur) > 1
            THEN 'repeat'
        ELSE 'ok' END AS verdict
    FROM plays
)
SELECT dt, verdict, count(*) AS row_count FROM judged GROUP BY ALL
