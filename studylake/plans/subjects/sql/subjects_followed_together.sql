WITH followers AS (
    SELECT *, count(*) OVER (PARTITION BY subject_id) AS size
    FROM (SELECT DISTINCT student_id, subject_id FROM follow_records)
    WHERE student_id IS NOT NULL
),
pairs AS (
    SELECT a.subject_id, b.subject_id AS other_subject_id, count(*) AS shared_students,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM followers a JOIN followers b ON a.student_id = b.student_id
    WHERE a.subject_id <> b.subject_id
    GROUP BY a.subject_id, b.subject_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT subject_id,
       row_number() OVER (
           PARTITION BY subject_id ORDER BY similarity DESC, other_subject_id
       )::INTEGER AS ranking,
       other_subject_id, shared_students, similarity
FROM pairs
QUALIFY ranking <= 5
