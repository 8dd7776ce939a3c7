SELECT student_id, registered_date, signup_source, s.course_id AS course_id_text,
       c.course_id, course_name
FROM numbered_students s JOIN courses c ON course_number = c.course_id
