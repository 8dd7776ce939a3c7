WITH course_names AS (
    SELECT course_id, min(course_name) AS course_name FROM courses GROUP BY course_id
), university_names AS (
    SELECT university_id, min(university_name) AS university_name
    FROM universities GROUP BY university_id
), enrolments AS (
    SELECT student_id, c.*, u.*
    FROM numbered_students
    LEFT JOIN course_names c ON course_number = c.course_id
    LEFT JOIN university_names u ON university_number = u.university_id
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY c.course_id DESC NULLS LAST, u.university_id DESC NULLS LAST
    ) = 1
), activity AS (
    SELECT 'access' AS kind, student_id, event_at AS moment FROM student_clicks
    UNION ALL SELECT 'session', student_id, started_at FROM session_records
    UNION ALL SELECT 'follow', student_id, followed_at FROM follow_records
    UNION ALL SELECT 'payment', student_id, payment_date FROM subscriptions
)
SELECT moment::DATE AS activity_date, course_id, university_id, course_name, university_name,
       count(*) FILTER (kind = 'access') AS accesses,
       count(*) FILTER (kind = 'session') AS sessions,
       count(*) FILTER (kind = 'follow') AS follows,
       count(*) FILTER (kind = 'payment') AS payments
FROM activity LEFT JOIN enrolments USING (student_id)
GROUP BY ALL
