SELECT CASE grouping(state_name, city_name) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
           AS place_level,
       state_name, city_name, count(DISTINCT student_id) AS students,
       count(DISTINCT student_id) FILTER (pays) AS paying_students
FROM (
    SELECT student_id, student_id IN (SELECT student_id FROM subscriptions) AS pays,
           nullif(lower(trim(state_name, ' ')), '') AS state_name,
           nullif(lower(trim(city_name, ' ')), '') AS city_name
    FROM students WHERE student_id IS NOT NULL
)
GROUP BY ROLLUP (state_name, city_name)
