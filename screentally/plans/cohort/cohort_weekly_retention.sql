-- Every member is looked up in every week since joining.
WITH held AS (
    SELECT DISTINCT upper(open_id) AS account, date_trunc('week', dt::DATE)::DATE AS monday
    FROM cohort_days
    WHERE open_id <> ''
), joiners AS (
    SELECT account, min(monday) AS join_week FROM held GROUP BY account
), expected AS (
    SELECT *, unnest(generate_series(
        0, ((SELECT max(dt)::DATE FROM cohort_days) - join_week) // 7))::INTEGER AS week_no
    FROM joiners
)
SELECT join_week, week_no, count(*) AS joined, count(monday) AS present,
    present / joined AS retention
FROM expected e LEFT JOIN held h ON h.account = e.account AND monday = join_week + 7 * week_no
GROUP BY join_week, week_no
