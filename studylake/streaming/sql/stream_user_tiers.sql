SELECT user_key, count_before, earlier.tier AS tier_before,
       count_before + streamed AS count_all_access, later.tier
FROM (
    SELECT user_key, coalesce(max(count_all_access), 0) AS count_before, count(*) AS streamed
    FROM delivered_clicks LEFT JOIN user_features USING (user_key)
    WHERE user_key IS NOT NULL
    GROUP BY user_key
)
JOIN stored_tiers earlier ON count_before BETWEEN earlier.fewest AND earlier.most
JOIN stored_tiers later ON count_before + streamed BETWEEN later.fewest AND later.most
