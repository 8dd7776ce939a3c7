SELECT week_start, page_category,
       row_number() OVER (
           PARTITION BY week_start, page_category ORDER BY users DESC, accesses DESC, page_name
       )::INTEGER AS ranking,
       page_name, users, accesses
FROM (
    SELECT date_trunc('week', event_at)::DATE AS week_start, page_category, page_name,
           count(DISTINCT user_key) AS users, count(*) AS accesses
    FROM page_events WHERE event_at IS NOT NULL AND page_name IS NOT NULL GROUP BY ALL
)
QUALIFY ranking <= 5
