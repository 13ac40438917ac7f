-- Members who paid before joining and within 0, 7 and 30 days after.
WITH payments AS (
    SELECT order_id, upper(third_open_id) AS buyer, pay_time::DATE AS paid_on
    FROM movie_orders
    WHERE dt = '2019-12-22' AND paid_on BETWEEN DATE '2019-03-20' AND DATE '2019-12-18'
        AND order_type <> 5 AND source_sign = '6' AND appcode = '1028'
        AND test_flag = 0 AND flag = 0
        AND product_type NOT IN ('5', '7', 'P-Movie', 'P-Movie-Ticket')
), joiners AS (
    SELECT upper(open_id) AS account, dt::DATE AS joined, utype
    FROM cohort_days
    WHERE open_id <> ''
    QUALIFY row_number() OVER (PARTITION BY upper(open_id) ORDER BY dt, utype NULLS LAST) = 1
)
SELECT strftime(joined, '%Y-%m') AS join_month, utype,
    count(DISTINCT account) AS members,
    count(DISTINCT account) FILTER (paid_on < joined) AS paid_before,
    count(DISTINCT account) FILTER (paid_on = joined) AS paid_0,
    count(DISTINCT account) FILTER (paid_on BETWEEN joined AND joined + 7) AS paid_7,
    count(DISTINCT account) FILTER (paid_on BETWEEN joined AND joined + 30) AS paid_30
FROM joiners LEFT JOIN payments ON buyer = account
WHERE joined <= DATE '2019-12-18'
GROUP BY ALL
