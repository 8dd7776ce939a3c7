SELECT u.user_key, c.page_category, count(e.user_key) AS accesses, count_all_access
FROM user_features u
CROSS JOIN (SELECT DISTINCT page_category FROM page_events) c
LEFT JOIN page_events e
    ON e.user_key = u.user_key AND e.page_category IS NOT DISTINCT FROM c.page_category
GROUP BY u.user_key, c.page_category, count_all_access
