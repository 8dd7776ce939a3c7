SELECT grouping(platform, marketing_medium, user_type)::INTEGER AS rolled_up,
       platform, marketing_medium, user_type, count(*) AS accesses,
       count(DISTINCT user_key) AS users, count(DISTINCT session_uuid) AS visits
FROM page_events
GROUP BY CUBE (platform, marketing_medium, user_type)
HAVING count(*) > 0
