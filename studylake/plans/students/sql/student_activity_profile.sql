SELECT student_id, registered_date,
       (SELECT count(*) FROM student_clicks t WHERE t.student_id = s.student_id) AS accesses,
       (SELECT count(DISTINCT started_at) FROM session_records t WHERE t.student_id = s.student_id)
           AS sessions,
       (SELECT count(DISTINCT subject_id) FROM follow_records t WHERE t.student_id = s.student_id)
           AS subjects_followed,
       (SELECT count(DISTINCT payment_date) FROM subscriptions t WHERE t.student_id = s.student_id)
           AS payments,
       (SELECT max(payment_date) FROM subscriptions t WHERE t.student_id = s.student_id)
           AS last_payment
FROM (SELECT student_id, min(registered_date) AS registered_date FROM students GROUP BY ALL) s
WHERE student_id IS NOT NULL
