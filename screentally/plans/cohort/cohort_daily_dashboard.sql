-- Each day's figures, recounted from all history up to that day.
WITH payments AS (
    SELECT order_id, upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt = '2019-12-22' AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
), calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-04-01', DATE '2019-12-18', INTERVAL 1 DAY) AS t(moment)
), held AS (
    SELECT DISTINCT dt::DATE AS held_on, open_id,
        EXISTS (SELECT 1 FROM payments WHERE buyer = open_id AND paid_on >= dt::DATE) AS pays
    FROM cohort_days
)
SELECT dt,
    count(DISTINCT open_id) FILTER (held_on = d) AS members,
    count(DISTINCT open_id) - count(DISTINCT open_id) FILTER (held_on < d) AS new_members,
    count(DISTINCT open_id) AS reach,
    count(DISTINCT open_id) FILTER (held_on = d AND pays) AS converted,
    converted / nullif(members, 0) AS conversion_rate
FROM calendar LEFT JOIN held ON held_on <= d
GROUP BY dt
