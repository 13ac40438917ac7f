-- Every value of the five id columns, and whether its id is kept.
WITH lines AS (
    SELECT *, try_cast(regexp_extract(vip_pay_time, '^\d{4}-\d{2}-\d{2}') AS DATE) AS day
    FROM vip_orders
), cells AS (
    SELECT source, id_column, nullif(replace(upper(raw), ' ', ''), '') AS id, day,
        replace(upper(beside), ' ', '') AS beside
    FROM (
        SELECT 'cohort_days', 'open_id', open_id, dt::DATE, NULL::VARCHAR FROM cohort_days
        UNION ALL
        SELECT 'device_accounts', 'third_open_id', third_open_id, dt::DATE, NULL
        FROM device_accounts
        UNION ALL
        SELECT 'movie_orders', 'third_open_id', third_open_id, pay_time::DATE, NULL
        FROM movie_orders
        UNION ALL
        SELECT 'vip_orders', 'qq_openid', qq_openid, day, wx_openid FROM lines
        UNION ALL
        SELECT 'vip_orders', 'wx_openid', wx_openid, day, qq_openid FROM lines
    ) t(source, id_column, raw, day, beside)
), recent AS (
    SELECT id FROM cells WHERE day >= DATE '2019-07-12' AND id IS NOT NULL
), kept AS (
    SELECT id FROM recent
    UNION
    SELECT id FROM cells WHERE id IS NOT NULL AND beside IN (FROM recent)
)
SELECT p.source, p.id_column, count(c.source) AS row_count,
    count(c.id) FILTER (k.id IS NULL) AS erased_rows,
    count(DISTINCT c.id) FILTER (k.id IS NULL) AS erased_ids, count(DISTINCT k.id) AS kept_ids
FROM (
    VALUES ('cohort_days', 'open_id'), ('device_accounts', 'third_open_id'),
        ('movie_orders', 'third_open_id'), ('vip_orders', 'qq_openid'), ('vip_orders', 'wx_openid')
) p(source, id_column)
LEFT JOIN cells c ON c.source = p.source AND c.id_column = p.id_column
LEFT JOIN kept k ON k.id = c.id
GROUP BY ALL
