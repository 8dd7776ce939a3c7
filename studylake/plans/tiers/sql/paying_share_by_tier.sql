SELECT tier, count(*) AS students, count(*) FILTER (pays) AS paying_students,
       count(*) FILTER (pays) / count(*) AS paying_share
FROM (
    SELECT coalesce(max(count_all_access), 0) AS n,
           student_id IN (SELECT student_id FROM subscriptions) AS pays
    FROM students LEFT JOIN tiered_users USING (student_id)
    WHERE student_id IS NOT NULL
    GROUP BY student_id
)
JOIN stored_tiers ON n BETWEEN fewest AND most
GROUP BY tier
