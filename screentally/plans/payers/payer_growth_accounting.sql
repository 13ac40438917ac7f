-- Each payer's standing in each month, read from all their lines so far.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
), calendar AS (
    SELECT moment::DATE AS d, strftime(moment, '%Y-%m-%d') AS dt
    FROM generate_series(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) AS t(moment)
), standing AS (
    SELECT d, payer,
        bool_or(paid_on >= d) AS buys,
        bool_or(date_diff('month', paid_on, d) = 1) AS bought_last_month,
        bool_or(paid_on < d) AS bought_before
    FROM calendar LEFT JOIN lines ON paid_on <= last_day(d)
    GROUP BY d, payer
)
SELECT strftime(d, '%Y-%m') AS month_id,
    count(*) FILTER (buys) AS buyers,
    count(*) FILTER (buys AND NOT bought_before) AS new_payers,
    count(*) FILTER (buys AND bought_last_month) AS retained,
    count(*) FILTER (buys AND bought_before AND NOT bought_last_month) AS returned,
    count(*) FILTER (bought_last_month AND NOT buys) AS lapsed
FROM standing
GROUP BY d
