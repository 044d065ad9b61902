SELECT DISTINCT course_id, assignment_id, user_id, num_assigned, num_completed FROM overview
