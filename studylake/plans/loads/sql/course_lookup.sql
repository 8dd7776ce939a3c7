SELECT course_id AS CId, course_name AS Name FROM courses WHERE course_id = 1199555
