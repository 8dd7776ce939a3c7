WITH cohorts AS (
    SELECT student_id, date_trunc('week', min(registered_date))::DATE AS cohort_week
    FROM students WHERE student_id IS NOT NULL GROUP BY student_id
),
active AS (
    SELECT DISTINCT student_id, date_trunc('week', started_at)::DATE AS active_week
    FROM session_records
)
SELECT cohort_week, ((monday::DATE - cohort_week) // 7)::INTEGER AS weeks_since,
       count(*) AS cohort_size, count(active_week) AS active_students,
       count(active_week) / count(*) AS retention
FROM cohorts
JOIN generate_series(TIMESTAMP '2023-12-25', TIMESTAMP '2024-03-04', INTERVAL 7 DAY) t(monday)
    ON cohort_week BETWEEN DATE '2023-12-25' AND monday::DATE
LEFT JOIN active ON active.student_id = cohorts.student_id AND active_week = monday::DATE
GROUP BY cohort_week, monday
