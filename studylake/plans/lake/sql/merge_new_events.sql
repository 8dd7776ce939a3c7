SELECT event_uuid, event_at, user_key, page_category
FROM delivered_clicks ANTI JOIN page_events USING (event_uuid)
WHERE event_uuid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_uuid ORDER BY received_at, line_id) = 1
