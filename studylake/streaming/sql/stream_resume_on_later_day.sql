SELECT CASE WHEN received_at < '2024-01-31' THEN DATE '2023-12-25'
            WHEN received_at < '2024-03-09' THEN DATE '2024-02-01'
            ELSE DATE '2024-03-11' END AS run_date,
       started_at AS SessionStartTime, student_id AS StudentId, client AS StudentClient
FROM session_records
