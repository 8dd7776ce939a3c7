SELECT f.line_id, f.student_id, subject_id, followed_at, started_at AS session_started_at, client
FROM follow_records f
LEFT JOIN (SELECT * FROM session_records WHERE hours_off <= 1) s
    ON s.student_id = f.student_id
   AND started_at BETWEEN followed_at - INTERVAL 30 MINUTE AND followed_at
WHERE f.student_id IS NOT NULL AND f.hours_off <= 1
QUALIFY row_number() OVER (PARTITION BY f.line_id ORDER BY started_at DESC, s.line_id) = 1
