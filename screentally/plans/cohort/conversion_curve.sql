-- The conversion curve, with all members recounted for every waiting time.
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
), waits AS (
    SELECT paid, (coalesce(paid, DATE '2019-12-18') - joined)::INTEGER AS waited FROM members
), steps AS (
    SELECT step, count(*) AS waiting, count(paid) FILTER (waited = step) AS converted
    FROM (SELECT DISTINCT waited AS step FROM waits) JOIN waits ON waited >= step
    GROUP BY step
)
SELECT s.step AS days_since_joining, s.waiting, s.converted,
    1 - product(1 - e.converted / e.waiting) AS converted_share
FROM steps s JOIN steps e ON e.step <= s.step
GROUP BY s.step, s.waiting, s.converted
