-- Each figure of a profile is looked up for each account.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
), counted AS (
    SELECT DISTINCT partition_day AS dt, upper(mac) AS device, start_time, stop_time, dur
    FROM plays
    WHERE dur BETWEEN 60 AND 86400
), sign_ins AS (
    SELECT DISTINCT dt, upper(mac) AS device, upper(third_open_id) AS account
    FROM device_accounts
    WHERE mac NOT IN ('', '020000000000')
), accounts AS (
    SELECT upper(open_id) AS id FROM cohort_days
    UNION SELECT upper(third_open_id) FROM device_accounts
    UNION SELECT upper(payer) FROM lines
)
SELECT id AS open_id,
    (SELECT min(dt) FROM cohort_days c WHERE upper(c.open_id) = id) AS first_cohort_dt,
    (SELECT count(DISTINCT dt) FROM cohort_days c WHERE upper(c.open_id) = id) AS member_days,
    (SELECT count(DISTINCT device) FROM sign_ins WHERE account = id) AS devices,
    (SELECT coalesce(sum(dur), 0) FROM sign_ins JOIN counted USING (dt, device)
     WHERE account = id)::BIGINT AS watch_dur,
    (SELECT coalesce(sum(price), 0) FROM lines WHERE upper(payer) = id)::DECIMAL(28, 2) AS vip_amount
FROM accounts
WHERE id <> ''
