-- Households from the full transitive closure of shared devices.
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
), sizes AS (
    SELECT household_id, count(DISTINCT account) AS accounts, count(DISTINCT device) AS devices
    FROM homes JOIN links USING (account)
    GROUP BY household_id
)
SELECT account AS open_id, household_id, accounts, devices
FROM homes JOIN sizes USING (household_id)
