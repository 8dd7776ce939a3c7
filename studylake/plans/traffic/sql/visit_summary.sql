SELECT session_uuid,
       first(user_key ORDER BY event_at, user_key) FILTER (user_key IS NOT NULL) AS user_key,
       min(event_at) AS started_at, max(event_at) AS ended_at,
       count(*) AS events, count(DISTINCT page_name) AS pages,
       first(page_category ORDER BY event_at, page_category NULLS LAST) AS entry_category,
       first(page_category ORDER BY event_at DESC, page_category NULLS LAST) AS exit_category
FROM page_events
WHERE session_uuid IS NOT NULL AND event_at IS NOT NULL
GROUP BY session_uuid
