WITH first_step AS (
    SELECT student_id, min(event_at) AS subject_at
    FROM student_clicks
    WHERE student_id IS NOT NULL AND event_at IS NOT NULL AND page_category = 'disciplina'
    GROUP BY student_id
),
second_step AS (
    SELECT *, (SELECT min(event_at) FROM student_clicks c
               WHERE c.student_id = s.student_id AND page_category = 'arquivo'
                 AND event_at > subject_at) AS file_at
    FROM first_step s
),
third_step AS (
    SELECT *, (SELECT min(payment_date) FROM subscriptions p
               WHERE p.student_id = s.student_id AND payment_date > file_at) AS paid_at
    FROM second_step s
)
SELECT *, 1 + (file_at IS NOT NULL)::INTEGER + (paid_at IS NOT NULL)::INTEGER AS steps_reached
FROM third_step
