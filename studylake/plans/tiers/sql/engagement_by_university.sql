SELECT university_name, count(DISTINCT student_id) AS students,
       sum(if(tier = 'Infrequent', count_all_access, 0))::BIGINT AS Infrequent,
       sum(if(tier = 'Moderated', count_all_access, 0))::BIGINT AS Moderated,
       sum(if(tier = 'Frequent', count_all_access, 0))::BIGINT AS Frequent
FROM (
    SELECT DISTINCT university_name, user_key, student_id, tier, count_all_access
    FROM tiered_users
    JOIN numbered_students USING (student_id)
    JOIN universities ON university_number = universities.university_id
    WHERE tier <> 'Outlier'
)
GROUP BY university_name
