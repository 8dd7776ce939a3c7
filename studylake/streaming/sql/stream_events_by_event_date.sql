SELECT year(event_at)::INTEGER AS year, month(event_at)::INTEGER AS month,
       day(event_at)::INTEGER AS day, count(*) AS row_count,
       count(DISTINCT event_uuid) AS distinct_events, count(DISTINCT user_key) AS users
FROM delivered_clicks
GROUP BY ALL
