WITH lake AS (SELECT user_key FROM page_events UNION ALL SELECT user_key FROM delivered_clicks)
SELECT output_name, count(dataset) AS row_count, NULL::BIGINT AS total_accesses
FROM unnest(['universities', 'courses', 'subjects', 'students', 'subscriptions']) t(output_name)
LEFT JOIN current_records ON dataset = output_name
GROUP BY output_name
UNION ALL
SELECT 'events', count(*), NULL FROM lake
UNION ALL
SELECT 'user_categories', count(DISTINCT user_key), count(user_key) FROM lake
