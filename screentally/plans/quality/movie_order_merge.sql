-- The current table, derived from each order's whole history at once.
WITH appearances AS (
    SELECT DISTINCT *, (
        third_open_id, pay_time, order_type, source_sign, appcode, test_flag, flag, product_type
    ) AS fields
    FROM movie_orders
), compared AS (
    SELECT *, lag(dt) OVER w IS NOT NULL AND lag(fields) OVER w IS DISTINCT FROM fields AS differs
    FROM appearances
    WINDOW w AS (PARTITION BY order_id ORDER BY dt)
)
SELECT order_id, third_open_id, pay_time, flag,
    min(dt) OVER w AS first_dt,
    max(dt) FILTER (differs) OVER w AS changed_dt,
    dt < (SELECT max(dt) FROM movie_orders) AS vanished
FROM compared
WINDOW w AS (PARTITION BY order_id)
QUALIFY dt = max(dt) OVER w
