WITH moments AS (
    SELECT *, event_at - lag(event_at) OVER (PARTITION BY user_key ORDER BY event_at) AS pause
    FROM (SELECT DISTINCT user_key, event_at FROM page_events WHERE event_at IS NOT NULL)
),
numbered AS (
    SELECT user_key, event_at,
           count(*) FILTER (pause IS NULL OR pause > INTERVAL 30 MINUTE)
               OVER (PARTITION BY user_key ORDER BY event_at) AS session_no
    FROM moments
)
SELECT user_key, session_no, min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS events, count(DISTINCT page_category) AS categories
FROM page_events JOIN numbered USING (user_key, event_at)
GROUP BY user_key, session_no
