-- Gaps between pay dates, with percentiles taken from the sorted gaps.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
), purchases AS (
    SELECT (row_number() OVER w)::INTEGER AS purchase_no,
        (lead(paid_on) OVER w - paid_on)::INTEGER AS gap
    FROM (SELECT DISTINCT payer, paid_on FROM lines)
    WINDOW w AS (PARTITION BY payer ORDER BY paid_on)
)
SELECT purchase_no, count(*) AS payers, count(gap) AS repeaters, avg(gap) AS mean_gap,
    list(gap ORDER BY gap NULLS LAST)[(count(gap) + 1) // 2] AS median_gap,
    list(gap ORDER BY gap NULLS LAST)[(9 * count(gap) + 9) // 10] AS p90_gap
FROM purchases
GROUP BY purchase_no
