WITH states AS (
    SELECT record ->> 'Id' AS student_id, export_date, next_date,
           record ->> 'UniversityId' AS university_id, record ->> 'CourseId' AS course_id
    FROM export_elements JOIN accepted_exports USING (source_table, dataset, export_date)
    WHERE dataset = 'students' AND student_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY student_id, export_date
        ORDER BY university_id DESC NULLS LAST, course_id DESC NULLS LAST) = 1
),
marked AS (
    SELECT *, lag(next_date) OVER (
        PARTITION BY student_id, university_id, course_id ORDER BY export_date
    ) IS DISTINCT FROM export_date AS opens
    FROM states
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY student_id ORDER BY export_date) AS run
    FROM marked
)
SELECT student_id, min(export_date) AS valid_from,
       last(next_date ORDER BY export_date) AS valid_to, university_id, course_id
FROM numbered
GROUP BY student_id, run, university_id, course_id
