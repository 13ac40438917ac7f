-- A verdict for every single line, totalled by snapshot.
WITH judged AS (
    SELECT dt, price, if(qq_openid = '', wx_openid, qq_openid) AS payer,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on,
        CASE
            WHEN price IS NULL THEN 'no_price'
            WHEN price <= 0 THEN 'not_paid'
            WHEN paid_on IS NULL THEN 'bad_time'
            WHEN payer IS NULL THEN 'null_payer'
            WHEN payer = '' THEN 'empty_payer'
            WHEN order_no IS NULL THEN 'no_order'
            ELSE 'ok' END AS verdict
    FROM vip_orders
)
SELECT dt, verdict, count(*) AS line_count, sum(price)::DECIMAL(28, 2) AS amount
FROM judged
GROUP BY ALL
