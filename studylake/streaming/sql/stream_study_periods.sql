WITH starts AS (
    SELECT student_id, started_at, count(*) AS copies,
           started_at - lag(started_at) OVER (PARTITION BY student_id ORDER BY started_at) AS pause
    FROM session_records
    WHERE student_id IS NOT NULL AND hours_off <= 1
    GROUP BY student_id, started_at
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY student_id ORDER BY started_at) AS period_no
    FROM starts
)
SELECT student_id, min(started_at) AS first_start, max(started_at) AS last_start,
       sum(copies)::BIGINT AS sessions
FROM numbered
GROUP BY student_id, period_no
