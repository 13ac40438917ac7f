-- Rows by their delay, with the share of all rightly timed rows that are no later.
WITH times AS (
    SELECT 'plays' AS source, partition_day::DATE AS arrived, start_time::DATE AS happened
    FROM plays
    UNION ALL
    SELECT 'client_log', strptime(log_day, '%Y%m%d')::DATE, event_time::DATE FROM client_log
), counted AS (
    SELECT source,
        CASE
            WHEN happened IS NULL THEN 'missing'
            WHEN happened < DATE '1971-01-01' THEN 'reset'
            WHEN happened > arrived THEN 'future'
            ELSE 'ok'
        END AS clock,
        if(clock = 'ok', arrived - happened, NULL)::INTEGER AS delay_days, count(*) AS row_count
    FROM times
    GROUP BY ALL
)
SELECT c.source, c.clock, c.delay_days, c.row_count,
    sum(o.row_count) FILTER (o.delay_days <= c.delay_days) / sum(o.row_count) AS complete_share
FROM counted c LEFT JOIN counted o ON o.source = c.source AND o.clock = 'ok'
GROUP BY c.source, c.clock, c.delay_days, c.row_count
