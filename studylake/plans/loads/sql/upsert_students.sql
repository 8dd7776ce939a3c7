WITH greatest_records AS (
    SELECT *
    FROM (SELECT 'old' AS side, * FROM students UNION ALL BY NAME
          SELECT 'new' AS side, * FROM exported_students)
    WHERE student_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY side, student_id
        ORDER BY registered_date DESC NULLS LAST, state_name DESC NULLS LAST,
                 city_name DESC NULLS LAST, university_id DESC NULLS LAST,
                 course_id DESC NULLS LAST, signup_source DESC NULLS LAST) = 1
),
versions AS (
    SELECT student_id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (side) FROM greatest_records)
    GROUP BY student_id
)
SELECT student_id,
       CASE WHEN versions = 2 THEN 'updated'
            WHEN count(*) OVER (PARTITION BY student_id) = 2 THEN 'unchanged'
            WHEN side = 'new' THEN 'inserted'
            ELSE 'deleted' END AS change_type,
       registered_date, state_name, city_name, university_id, course_id, signup_source
FROM greatest_records JOIN versions USING (student_id)
WHERE EXISTS (SELECT 1 FROM accepted_exports WHERE dataset = 'students')
QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY side) = 1
