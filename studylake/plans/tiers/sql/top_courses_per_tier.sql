SELECT tier,
       row_number() OVER (PARTITION BY tier ORDER BY accesses DESC, course_name NULLS LAST)::INTEGER
           AS ranking,
       course_name, accesses
FROM (
    SELECT tier, course_name, sum(count_all_access)::BIGINT AS accesses
    FROM tiered_users
    JOIN numbered_students USING (student_id)
    JOIN courses ON course_number = courses.course_id
    WHERE tier <> 'Outlier'
    GROUP BY ALL
)
QUALIFY ranking <= 10
