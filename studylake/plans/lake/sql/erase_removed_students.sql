WITH removed AS (
    SELECT DISTINCT student_id FROM students ANTI JOIN exported_students USING (student_id)
    WHERE EXISTS (SELECT 1 FROM accepted_exports WHERE dataset = 'students')
)
SELECT event_at::DATE AS event_date, count(*) - count(removed.student_id) AS rows_kept,
       count(removed.student_id) AS rows_erased
FROM student_clicks c LEFT JOIN removed ON c.student_id = removed.student_id
GROUP BY event_date
