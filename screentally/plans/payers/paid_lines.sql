-- The paid subscription lines with their payer.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
)
SELECT payer AS openid, paid_on AS pay_date, order_no, price FROM lines
