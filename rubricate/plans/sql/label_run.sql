SELECT course_id, assignment_id, label FROM catalogue
