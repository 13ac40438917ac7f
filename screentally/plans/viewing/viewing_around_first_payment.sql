-- Every pair of a new payer and a play, by days from the first payment.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
), counted AS (
    SELECT DISTINCT partition_day AS dt, upper(mac) AS device, start_time, stop_time, dur
    FROM plays
    WHERE dur BETWEEN 60 AND 86400
), sign_ins AS (
    SELECT DISTINCT dt, upper(mac) AS device, upper(third_open_id) AS account
    FROM device_accounts
    WHERE mac NOT IN ('', '020000000000')
), payers AS (
    SELECT upper(payer) AS account, min(paid_on) AS first_paid
    FROM lines
    GROUP BY ALL
    HAVING first_paid BETWEEN DATE '2019-11-15' AND DATE '2019-12-29'
), pairs AS (
    SELECT account, dt::DATE - first_paid AS n, dur
    FROM payers JOIN sign_ins USING (account) JOIN counted USING (dt, device)
)
SELECT n::INTEGER AS day_offset, count(DISTINCT account) AS viewers, count(account) AS vv,
    coalesce(sum(dur), 0)::BIGINT AS dur
FROM generate_series(-14, 14) AS offsets(n) LEFT JOIN pairs USING (n)
GROUP BY n
