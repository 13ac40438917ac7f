-- Each payer's monthly cents, split by seconds watched with the largest-remainder rule.
WITH lines AS (
    SELECT upper(if(qq_openid = '', wx_openid, qq_openid)) AS payer, price,
        try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS paid_on
    FROM vip_orders
    WHERE dt = '2020-01-08' AND price > 0 AND paid_on IS NOT NULL
), spend AS (
    SELECT payer, left(paid_on::VARCHAR, 7) AS month_id, (sum(price) * 100)::HUGEINT AS cents
    FROM lines
    GROUP BY ALL
), watched AS (
    SELECT payer, left(dt, 7) AS month_id, partner, sum(dur) AS seconds
    FROM (
        SELECT DISTINCT dt, upper(mac) AS device, upper(third_open_id) AS payer FROM device_accounts
    )
    JOIN (SELECT DISTINCT * REPLACE (upper(mac) AS mac) FROM plays)
        ON mac = device AND partition_day = dt
    WHERE payer <> '' AND device NOT IN ('', '020000000000') AND dur BETWEEN 60 AND 86400
        AND partner IS NOT NULL
    GROUP BY ALL
), claims AS (
    SELECT *, cents * coalesce(seconds, 1) AS due,
        sum(coalesce(seconds, 1)) OVER (PARTITION BY payer, month_id) AS whole
    FROM spend LEFT JOIN watched USING (payer, month_id)
), shares AS (
    SELECT month_id, partner, due // whole + (
        row_number() OVER (PARTITION BY payer, month_id ORDER BY due % whole DESC, partner)
        <= cents - sum(due // whole) OVER (PARTITION BY payer, month_id)
    )::INTEGER AS share
    FROM claims
)
SELECT month_id, partner, (sum(share)::DECIMAL(30, 0) * 0.01)::DECIMAL(28, 2) AS amount
FROM shares
GROUP BY month_id, partner
HAVING sum(share) > 0
