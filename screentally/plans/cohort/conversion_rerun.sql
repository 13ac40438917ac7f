-- Conversions, each day judged by the snapshot that last stated it.
WITH payments AS (
    SELECT dt AS snapshot_dt, order_id, upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt IN ('2019-12-15', '2019-12-22') AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
), stated AS (
    SELECT dt, open_id, if(dt < '2019-10-01', '2019-12-15', '2019-12-22') AS snapshot_dt
    FROM cohort_days
    WHERE dt BETWEEN '2019-03-20' AND '2019-12-18'
)
SELECT DISTINCT s.*
FROM stated s JOIN payments p USING (snapshot_dt)
WHERE buyer = open_id AND paid_on >= dt::DATE
