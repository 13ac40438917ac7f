-- Conversion after the n-th day of membership, with all members recounted for every n.
WITH payments AS (
    SELECT upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt = '2019-12-22' AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
), held AS (
    SELECT DISTINCT upper(open_id) AS member, dt::DATE AS d
    FROM cohort_days
    WHERE open_id <> '' AND dt <= '2019-12-18'
), members AS (
    SELECT member, joined, min(paid_on) AS paid
    FROM (SELECT member, min(d) AS joined FROM held GROUP BY member)
    LEFT JOIN payments ON buyer = member AND paid_on >= joined
    GROUP BY member, joined
), counted AS (
    SELECT member, paid, count(*)::INTEGER AS n
    FROM members JOIN held USING (member)
    WHERE paid IS NULL OR d <= paid
    GROUP BY member, paid
)
SELECT step AS member_days, count(*) AS waiting, count(paid) FILTER (n = step) AS converted,
    converted / waiting AS rate
FROM (SELECT DISTINCT n AS step FROM counted) JOIN counted ON n >= step
GROUP BY step
