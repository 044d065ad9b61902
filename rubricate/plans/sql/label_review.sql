SELECT course_id, assignment_id, user_id, 'Review: ' || slot_no AS header, score FROM student_slots
