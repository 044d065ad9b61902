SELECT seq, course_id, assignment_id, assessor_id, assessor FROM detail WHERE match_no <= 1
