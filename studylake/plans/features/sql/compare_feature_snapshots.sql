WITH clicks AS (
    SELECT side, user_key, lower(trim(page_category, ' ')) AS label
    FROM (
        SELECT unnest(['old', 'new']) AS side, user_key, page_category FROM page_events
        UNION ALL
        SELECT 'new', user_key, page_category FROM delivered_clicks
    )
    WHERE user_key IS NOT NULL
), features AS (
    SELECT label AS feature, bool_and(side = 'new') AS is_new FROM clicks
    WHERE label NOT IN ('', 'user_key', 'count_all_access') GROUP BY label
    UNION ALL
    SELECT 'count_all_access', false
), cells AS (
    SELECT feature, side, count(*) FILTER (feature IN (label, 'count_all_access')) AS n
    FROM features, clicks GROUP BY feature, side, user_key
), shares AS (
    SELECT *,
           count(*) FILTER (side = 'old') OVER up_to
               / nullif(count(*) FILTER (side = 'old') OVER everyone, 0)
           - count(*) FILTER (side = 'new') OVER up_to
               / count(*) FILTER (side = 'new') OVER everyone AS gap
    FROM cells
    WINDOW everyone AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY n)
)
SELECT feature, is_new,
       avg(n) FILTER (side = 'old') AS mean_before, avg(n) FILTER (side = 'new') AS mean_after,
       max(abs(gap)) AS shift
FROM features LEFT JOIN shares USING (feature)
GROUP BY feature, is_new
