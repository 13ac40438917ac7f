-- A breadth-first search that keeps the first visit of each account.
WITH RECURSIVE links AS (
    SELECT DISTINCT upper(mac) AS device, upper(third_open_id) AS account
    FROM device_accounts
    WHERE mac NOT IN ('', '020000000000') AND third_open_id <> ''
), neighbours AS (
    SELECT DISTINCT a.account, b.account AS other FROM links a JOIN links b USING (device)
), lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
), reached(account, hops, origin) USING KEY (account) AS (
    SELECT DISTINCT account, 0, account FROM links WHERE account IN (SELECT upper(payer) FROM lines)
    UNION ALL
    SELECT n.other, min(r.hops) + 1, min(r.origin)
    FROM reached r JOIN neighbours n USING (account)
    WHERE n.other NOT IN (SELECT account FROM recurring.reached)
    GROUP BY n.other
)
SELECT DISTINCT account AS open_id, hops, origin AS nearest_payer
FROM links LEFT JOIN reached USING (account)
