SELECT course_id, assignment_id, user_id, seq, page_id, assessment_pos, score FROM student_slots
