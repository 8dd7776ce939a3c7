SELECT activity_date, count(*) FILTER (started IS NULL) AS click_only,
       count(*) FILTER (clicked IS NULL) AS session_only,
       count(*) FILTER (clicked AND started) AS in_both, count(*) AS active_students
FROM (SELECT DISTINCT student_id, event_at::DATE AS activity_date, true AS clicked
      FROM student_clicks)
FULL JOIN (SELECT DISTINCT student_id, started_at::DATE AS activity_date, true AS started
           FROM session_records) USING (student_id, activity_date)
WHERE student_id IS NOT NULL AND activity_date IS NOT NULL
GROUP BY activity_date
