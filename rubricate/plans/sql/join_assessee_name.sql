SELECT seq, course_id, assignment_id, user_id, assessee FROM detail WHERE match_no <= 1
