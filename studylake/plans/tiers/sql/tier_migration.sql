SELECT a.tier AS from_tier, b.tier AS to_tier, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY a.tier) AS share
FROM (
    SELECT count(*) FILTER (strftime(event_at, '%Y-%m') = '2024-01') AS january,
           count(*) FILTER (strftime(event_at, '%Y-%m') = '2024-02') AS february
    FROM page_events WHERE user_key IS NOT NULL GROUP BY user_key
)
JOIN stored_tiers a ON january BETWEEN a.fewest AND a.most
JOIN stored_tiers b ON february BETWEEN b.fewest AND b.most
WHERE january + february > 0
GROUP BY a.tier, b.tier
