SELECT date_trunc('hour', started_at) AS window_start, client, count(*) AS sessions,
       count(DISTINCT student_id) AS students
FROM session_records
WHERE hours_off <= 1
GROUP BY ALL
