SELECT user_key, page_category, count(*) FILTER (is_old) AS accesses_before, count(*) AS accesses,
       (sum(count(*)) OVER (PARTITION BY user_key))::BIGINT AS count_all_access
FROM (
    SELECT user_key, page_category, true AS is_old FROM page_events
    UNION ALL
    SELECT user_key, page_category, false FROM delivered_clicks
)
WHERE user_key IS NOT NULL
GROUP BY user_key, page_category
