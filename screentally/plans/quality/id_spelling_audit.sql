-- Every left row is looked up in each of the three spellings.
WITH asked(link, id) AS (
    SELECT 'cohort_payment', open_id FROM cohort_days
    UNION ALL SELECT 'play_device', mac FROM plays
    UNION ALL SELECT 'listing_event', appname FROM app_info
), offered(link, id) AS (
    SELECT 'cohort_payment', nullif(upper(third_open_id), '') FROM movie_orders
    UNION SELECT 'play_device', nullif(upper(mac), '') FROM device_accounts
    UNION SELECT 'listing_event', nullif(upper(payload['app_package_name']), '') FROM client_log
), judged AS (
    SELECT link, id, CASE
        WHEN id IN (SELECT o.id FROM offered o WHERE o.link = a.link) THEN 'matched'
        WHEN upper(id) IN (SELECT o.id FROM offered o WHERE o.link = a.link) THEN 'case'
        WHEN translate(upper(id), ' :', '')
            IN (SELECT translate(o.id, ' :', '') FROM offered o WHERE o.link = a.link) THEN 'format'
        ELSE 'unmatched' END AS outcome
    FROM asked a
    WHERE id <> ''
)
SELECT link, outcome, count(DISTINCT id) AS id_count, count(*) AS row_count
FROM judged
GROUP BY link, outcome
