-- Orders whose sorted lists of lines differ between the snapshots.
WITH listed AS (
    SELECT order_no, price, dt = '2020-01-01' AS is_old,
        (qq_openid, wx_openid, vip_pay_time, price) AS line
    FROM vip_orders
    WHERE dt IN ('2020-01-01', '2020-01-08')
)
SELECT order_no,
    CASE WHEN NOT bool_or(is_old) THEN 'added' WHEN bool_and(is_old) THEN 'removed'
        ELSE 'changed' END AS change_kind,
    count(*) FILTER (is_old) AS old_lines,
    count(*) FILTER (NOT is_old) AS new_lines,
    (sum(price) FILTER (is_old))::DECIMAL(28, 2) AS old_amount,
    (sum(price) FILTER (NOT is_old))::DECIMAL(28, 2) AS new_amount
FROM listed
GROUP BY order_no
HAVING list(line ORDER BY line) FILTER (is_old)
    IS DISTINCT FROM list(line ORDER BY line) FILTER (NOT is_old)
