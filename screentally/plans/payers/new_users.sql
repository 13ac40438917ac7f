-- Payers with no earlier line, by pay date.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
)
SELECT paid_on::VARCHAR AS dt, count(DISTINCT payer) AS new_user
FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM lines e WHERE e.payer = l.payer AND e.paid_on < l.paid_on)
GROUP BY paid_on
