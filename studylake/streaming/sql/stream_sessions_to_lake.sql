SELECT started_at AS SessionStartTime, student_id AS StudentId, client AS StudentClient
FROM session_records
