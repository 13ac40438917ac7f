-- Each line is tested against the cohort on its own.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
), flagged AS (
    SELECT *, payer <> '' AND EXISTS (
        SELECT 1 FROM cohort_days WHERE upper(open_id) = upper(payer) AND dt::DATE <= paid_on
    ) AS reached
    FROM lines
)
SELECT paid_on::VARCHAR AS dt,
    count(DISTINCT payer) AS buy_user,
    count(DISTINCT order_no) AS buy_cnt,
    sum(price)::DECIMAL(28, 2) AS buy_amt,
    count(DISTINCT payer) FILTER (reached) AS cohort_user,
    count(DISTINCT order_no) FILTER (reached) AS cohort_cnt,
    (sum(price) FILTER (reached))::DECIMAL(28, 2) AS cohort_amt
FROM flagged
GROUP BY paid_on
