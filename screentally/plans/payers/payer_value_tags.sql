-- Scores from each payer's rank among all payers.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
), payers AS (
    SELECT payer AS openid, (DATE '2020-01-08' - max(paid_on))::INTEGER AS idle_days,
        count(DISTINCT order_no) AS order_count, sum(price)::DECIMAL(28, 2) AS amount
    FROM lines
    GROUP BY payer
), ranked AS (
    SELECT *, count(*) OVER () AS n,
        rank() OVER (ORDER BY idle_days DESC) - 1 AS idler,
        rank() OVER (ORDER BY order_count) - 1 AS rarer,
        rank() OVER (ORDER BY amount) - 1 AS cheaper
    FROM payers
)
SELECT openid, idle_days, order_count, amount,
    (1 + 5 * idler // n)::INTEGER AS recency_score,
    (1 + 5 * rarer // n)::INTEGER AS frequency_score,
    (1 + 5 * cheaper // n)::INTEGER AS spend_score
FROM ranked
