SELECT course_id,
       row_number() OVER (PARTITION BY course_id ORDER BY followers DESC, subject_id)::INTEGER
           AS ranking,
       subject_id, subject_name, followers
FROM (
    SELECT c.course_id, s.subject_id, min(subject_name) AS subject_name,
           count(DISTINCT student_id) AS followers
    FROM follow_records f
    JOIN numbered_students USING (student_id)
    JOIN courses c ON course_number = c.course_id
    JOIN subjects s ON s.subject_id = f.subject_id
    GROUP BY c.course_id, s.subject_id
)
QUALIFY ranking <= 5
