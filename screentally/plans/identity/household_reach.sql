-- Accounts and households, recounted for each day from all history up to it.
WITH RECURSIVE links AS (
    SELECT DISTINCT upper(mac) AS device, upper(third_open_id) AS account
    FROM device_accounts
    WHERE mac NOT IN ('', '020000000000') AND third_open_id <> ''
), neighbours AS (
    SELECT DISTINCT a.account, b.account AS other FROM links a JOIN links b USING (device)
), connected(account, other) AS (
    SELECT account, account FROM links
    UNION
    SELECT c.account, n.other FROM connected c JOIN neighbours n ON n.account = c.other
), homes AS (
    SELECT account, min(other) AS household_id FROM connected GROUP BY account
), calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-03-20', DATE '2020-01-12', INTERVAL 1 DAY) AS t(moment)
), members AS (
    SELECT upper(open_id) AS account, min(dt) AS joined
    FROM cohort_days
    WHERE open_id <> ''
    GROUP BY ALL
), housed AS (
    SELECT account, joined, coalesce(household_id, account) AS home
    FROM members LEFT JOIN homes USING (account)
)
SELECT dt, count(account) AS accounts, count(DISTINCT home) AS households,
    count(DISTINCT home) - count(DISTINCT home) FILTER (joined < dt) AS new_households
FROM calendar LEFT JOIN housed ON joined <= dt
GROUP BY dt
