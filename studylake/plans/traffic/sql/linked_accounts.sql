WITH RECURSIVE uses AS (
    SELECT DISTINCT student_id, install_uuid FROM student_clicks WHERE student_id <> ''
),
reachable (student_id, other_id) AS (
    SELECT student_id, student_id FROM uses
    UNION
    SELECT r.student_id, b.student_id
    FROM reachable r
    JOIN uses a ON a.student_id = r.other_id
    JOIN uses b ON b.install_uuid = a.install_uuid
)
SELECT student_id, min(other_id) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY student_id
