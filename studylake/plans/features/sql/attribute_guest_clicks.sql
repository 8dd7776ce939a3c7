WITH visits AS (
    SELECT session_uuid, any_value(user_key) AS visitor FROM page_events
    GROUP BY session_uuid HAVING count(DISTINCT user_key) = 1
), devices AS (
    SELECT install_uuid, any_value(user_key) AS holder FROM page_events
    GROUP BY install_uuid HAVING count(DISTINCT user_key) = 1
), clicks AS (
    SELECT coalesce(user_key, visitor, holder) AS user_key,
           CASE WHEN page_events.user_key IS NOT NULL THEN 'own'
                WHEN visitor IS NOT NULL THEN 'visit'
                WHEN holder IS NOT NULL THEN 'device'
                ELSE 'own' END AS way
    FROM page_events LEFT JOIN visits USING (session_uuid) LEFT JOIN devices USING (install_uuid)
)
SELECT user_key,
       count(*) FILTER (way = 'own') AS own_accesses,
       count(*) FILTER (way = 'visit') AS by_visit,
       count(*) FILTER (way = 'device') AS by_device,
       count(*) AS count_all_access
FROM clicks
GROUP BY user_key
