SELECT student_id, max(started_at) AS last_seen,
       last(client ORDER BY started_at, line_id) AS last_client, count(*) AS sessions
FROM session_records
WHERE student_id IS NOT NULL AND started_at <= received_at
GROUP BY student_id
