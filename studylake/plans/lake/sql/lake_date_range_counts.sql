SELECT year(event_at)::INTEGER AS year, month(event_at)::INTEGER AS month,
       day(event_at)::INTEGER AS day, page_category,
       count(*) AS accesses, count(DISTINCT user_key) AS users
FROM page_events
WHERE event_at::DATE BETWEEN DATE '2023-12-29' AND DATE '2024-01-04'
GROUP BY ALL
