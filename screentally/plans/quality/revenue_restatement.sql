-- Each day's orders in the old snapshot, joined to the same day's orders in the new one.
WITH booked AS (
    SELECT dt AS taken, order_no, sum(price) AS amount,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE price > 0 AND paid_on <= DATE '2020-01-01'
    GROUP BY ALL
)
SELECT strftime(coalesce(o.paid_on, n.paid_on), '%Y-%m-%d') AS dt,
    coalesce(sum(o.amount), 0)::DECIMAL(28, 2) AS old_amount,
    coalesce(sum(n.amount) FILTER (o.taken IS NULL), 0)::DECIMAL(28, 2) AS added,
    coalesce(sum(o.amount) FILTER (n.taken IS NULL), 0)::DECIMAL(28, 2) AS removed,
    coalesce(sum(n.amount - o.amount), 0)::DECIMAL(28, 2) AS repriced,
    coalesce(sum(n.amount), 0)::DECIMAL(28, 2) AS new_amount
FROM (SELECT * FROM booked WHERE taken = '2020-01-01') o
FULL JOIN (SELECT * FROM booked WHERE taken = '2020-01-08') n
    ON o.paid_on = n.paid_on AND o.order_no IS NOT DISTINCT FROM n.order_no
GROUP BY 1
