-- Each payer's days, orders and spend.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
)
SELECT payer AS openid, min(paid_on) AS first_date, max(paid_on) AS last_date,
    count(DISTINCT paid_on) AS pay_days, count(DISTINCT order_no) AS order_count,
    sum(price)::DECIMAL(28, 2) AS amount
FROM lines
GROUP BY payer
