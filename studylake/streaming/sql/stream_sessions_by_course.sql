SELECT started_at::DATE AS session_date, course_name, count(DISTINCT line_id) AS sessions
FROM session_records
JOIN numbered_students USING (student_id)
JOIN courses ON course_number = courses.course_id
WHERE started_at IS NOT NULL
GROUP BY ALL
