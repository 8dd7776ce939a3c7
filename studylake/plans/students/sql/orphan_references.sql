WITH pointers AS (
    SELECT 'student_course' AS link, course_id IS NULL AS is_null,
           (SELECT count(*) FROM courses c WHERE c.course_id = course_number) AS matches
    FROM numbered_students
    UNION ALL
    SELECT 'student_university', university_id IS NULL,
           (SELECT count(*) FROM universities u WHERE u.university_id = university_number)
    FROM numbered_students
    UNION ALL
    SELECT 'payment_student', student_id IS NULL,
           (SELECT count(*) FROM students s WHERE s.student_id = p.student_id)
    FROM subscriptions p
    UNION ALL
    SELECT 'event_student', student_id IS NULL,
           (SELECT count(*) FROM students s WHERE s.student_id = c.student_id)
    FROM student_clicks c
    UNION ALL
    SELECT 'follow_subject', subject_id IS NULL,
           (SELECT count(*) FROM subjects s WHERE s.subject_id = f.subject_id)
    FROM follow_records f
)
SELECT link, count(matches) AS row_count, count(*) FILTER (is_null) AS null_refs,
       count(*) FILTER (NOT is_null AND matches = 0) AS unmatched,
       count(*) FILTER (matches = 1) AS matched_once, count(*) FILTER (matches > 1) AS matched_many
FROM unnest([
    'student_course', 'student_university', 'payment_student', 'event_student', 'follow_subject'
]) t(link)
LEFT JOIN pointers USING (link)
GROUP BY link
