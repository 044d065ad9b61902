SELECT course_id, assignment_id, user_id, slot_no, assessor_id, score FROM student_slots
