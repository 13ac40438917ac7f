-- The smallest account of each device and day.
WITH sign_ins AS (
    SELECT DISTINCT dt, upper(mac) AS device, upper(third_open_id) AS account FROM device_accounts
)
SELECT dt, device AS mac, min(account) AS open_id, count(account) AS candidates
FROM sign_ins
GROUP BY dt, device
