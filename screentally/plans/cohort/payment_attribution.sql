-- Each order with the best of all cohort rows in the 30 days before it.
WITH payments AS (
    SELECT order_id, upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt = '2019-12-22' AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
)
SELECT order_id, buyer AS open_id, paid_on AS pay_date, c.dt AS cohort_dt, utype
FROM payments LEFT JOIN cohort_days c
    ON nullif(upper(c.open_id), '') = buyer AND c.dt::DATE BETWEEN paid_on - 30 AND paid_on
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY c.dt DESC, utype NULLS LAST) = 1
