-- Subscriber figures of every pay date, once all lines have arrived.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
), calendar AS (
    SELECT DISTINCT paid_on AS d, paid_on::VARCHAR AS dt FROM lines
)
SELECT c.dt,
    count(DISTINCT payer) AS total_user,
    nullif(
        count(DISTINCT payer) FILTER (payer <> '')
        - count(DISTINCT payer) FILTER (payer <> '' AND paid_on < d), 0) AS new_user,
    count(DISTINCT payer) FILTER (paid_on = d) AS buy_user,
    count(DISTINCT order_no) FILTER (paid_on = d) AS buy_cnt,
    (sum(price) FILTER (paid_on = d))::DECIMAL(28, 2) AS buy_amt
FROM calendar c LEFT JOIN lines l ON paid_on <= d
GROUP BY c.dt
