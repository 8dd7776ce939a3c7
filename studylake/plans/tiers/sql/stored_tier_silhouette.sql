WITH points AS (
    SELECT tier, count_all_access AS n, count(*) AS users
    FROM tiered_users WHERE tier <> 'Outlier' GROUP BY ALL
),
distances AS (
    SELECT p.tier, p.n, p.users, o.tier = p.tier AS is_own,
           sum(o.users * (p.n - o.n) ** 2)
               / nullif(sum(o.users) - (o.tier = p.tier)::INTEGER, 0) AS distance
    FROM points p, points o
    GROUP BY p.tier, p.n, p.users, o.tier
),
scores AS (
    SELECT tier, users, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b,
           CASE WHEN b IS NOT NULL THEN coalesce((b - a) / greatest(a, b), 0) END AS score
    FROM distances
    GROUP BY tier, n, users
)
SELECT coalesce(tier, 'All') AS tier, sum(users)::BIGINT AS users,
       sum(users * score) / sum(users) AS silhouette
FROM scores
GROUP BY ROLLUP (scores.tier)
HAVING count(*) > 0
