-- Each view and download paired with all searches of the half hour before it; the latest wins.
WITH events AS (
    SELECT DISTINCT upper(mac) AS device, event_time, event_name,
        trim(lower(payload['keyword']), ' ') AS keyword, upper(payload['app_package_name']) AS apk
    FROM client_log
    WHERE productid = 'CC_AppStore' AND event_time IS NOT NULL AND mac NOT IN ('', '020000000000')
), searches AS (
    SELECT DISTINCT device, event_time, keyword FROM events
    WHERE event_name = 'search' AND keyword <> ''
), credits AS (
    SELECT s.keyword, (s.device, s.event_time) AS search, e.event_name, e.apk
    FROM events e JOIN searches s ON s.device = e.device
        AND s.event_time BETWEEN e.event_time - INTERVAL 1800 SECOND AND e.event_time
    WHERE e.event_name IN ('detail_exposure', 'download')
    QUALIFY rank() OVER (
        PARTITION BY e.device, e.event_time ORDER BY s.event_time DESC, s.keyword
    ) = 1
), outcomes AS (
    SELECT keyword, count(DISTINCT search) FILTER (event_name = 'detail_exposure') AS viewed,
        count(DISTINCT search) FILTER (event_name = 'download') AS downloaded
    FROM credits
    GROUP BY keyword
), apps AS (
    SELECT keyword, first(apk ORDER BY n DESC, apk) AS top_apk
    FROM (
        SELECT keyword, apk, count(DISTINCT search) AS n FROM credits
        WHERE event_name = 'download' AND apk <> ''
        GROUP BY ALL
    )
    GROUP BY keyword
)
SELECT keyword, count(*) AS searches, count(DISTINCT device) AS devices,
    coalesce(viewed, 0) AS viewed, coalesce(downloaded, 0) AS downloaded, top_apk
FROM searches LEFT JOIN outcomes USING (keyword) LEFT JOIN apps USING (keyword)
GROUP BY ALL
