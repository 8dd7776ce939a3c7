WITH loaded AS (
    SELECT event_at, event_uuid FROM delivered_clicks
    WHERE event_at::DATE BETWEEN DATE '2024-03-04' AND DATE '2024-03-10'
)
SELECT year(event_at)::INTEGER AS year, month(event_at)::INTEGER AS month,
       day(event_at)::INTEGER AS day,
       count(*) AS row_count, count(DISTINCT event_uuid) AS distinct_events
FROM (
    SELECT * FROM loaded
    UNION ALL
    SELECT event_at, event_uuid
    FROM page_events e ANTI JOIN loaded ON e.event_at::DATE = loaded.event_at::DATE
)
GROUP BY ALL
