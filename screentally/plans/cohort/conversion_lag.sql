-- The next payment after each day of membership.
WITH payments AS (
    SELECT order_id, upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt = '2019-12-22' AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
)
SELECT dt, open_id, min(paid_on) AS pay_date, (min(paid_on) - dt::DATE)::INTEGER AS lag_days
FROM cohort_days LEFT JOIN payments ON buyer = open_id AND paid_on >= dt::DATE
WHERE open_id IS NOT NULL AND dt BETWEEN '2019-03-20' AND '2019-12-18'
GROUP BY dt, open_id
