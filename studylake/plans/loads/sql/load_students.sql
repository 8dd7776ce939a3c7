SELECT registered_date AS RegisteredDate, student_id AS Id, state_name AS State, city_name AS City,
       university_id AS UniversityId, course_id AS CourseId, signup_source AS SignupSource
FROM exported_students
