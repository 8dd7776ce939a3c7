SELECT from_category, to_category, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
FROM (
    SELECT page_category AS from_category, lead(page_category) OVER (
        PARTITION BY session_uuid ORDER BY event_at, event_uuid NULLS LAST, page_category
    ) AS to_category
    FROM (SELECT DISTINCT session_uuid, event_at, event_uuid, page_category FROM page_events)
    WHERE session_uuid IS NOT NULL AND event_at IS NOT NULL AND page_category IS NOT NULL
)
WHERE to_category IS NOT NULL
GROUP BY from_category, to_category
