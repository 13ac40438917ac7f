-- Each month of each intake, recounted from the intake's lines so far.
WITH lines AS (
    SELECT if(qq_openid = '', wx_openid, qq_openid) AS payer, order_no, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL AND payer <> ''
), calendar AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(paid_on)), DATE '2020-01-01', INTERVAL 1 MONTH))::DATE AS d
    FROM lines
), dated AS (
    SELECT payer, price, date_trunc('month', paid_on)::DATE AS paid_in,
        date_trunc('month', min(paid_on) OVER (PARTITION BY payer))::DATE AS intake
    FROM lines
)
SELECT strftime(intake, '%Y-%m') AS first_month,
    date_diff('month', intake, d)::INTEGER AS month_no,
    count(DISTINCT payer) AS payers,
    count(DISTINCT payer) FILTER (paid_in = d) AS buyers,
    coalesce(sum(price) FILTER (paid_in = d), 0)::DECIMAL(28, 2) AS revenue,
    sum(price)::DOUBLE / payers AS value_per_payer
FROM calendar JOIN dated ON paid_in <= d
GROUP BY intake, d
