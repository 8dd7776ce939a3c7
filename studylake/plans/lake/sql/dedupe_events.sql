SELECT event_uuid, event_at, user_key, page_category,
       if(event_uuid IS NULL, 1, count(*) OVER (PARTITION BY event_uuid)) AS copies
FROM page_events
QUALIFY event_uuid IS NULL OR row_number() OVER (
    PARTITION BY event_uuid
    ORDER BY event_at NULLS LAST, user_key NULLS LAST, page_category NULLS LAST) = 1
