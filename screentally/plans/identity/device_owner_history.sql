-- Periods, found as days with the same difference between two positions.
WITH owners AS (
    SELECT upper(mac) AS device, dt, min(upper(third_open_id)) AS open_id
    FROM device_accounts
    WHERE mac IS NOT NULL AND third_open_id IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY dt)
        - row_number() OVER (PARTITION BY device, open_id ORDER BY dt) AS stretch
    FROM owners
)
SELECT device AS mac, min(dt) AS valid_from,
    lead(min(dt)) OVER (PARTITION BY device ORDER BY min(dt)) AS valid_to,
    open_id, count(*) AS days_seen
FROM numbered
GROUP BY device, open_id, stretch
