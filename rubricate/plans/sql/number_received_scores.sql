SELECT course_id, assignment_id, user_id,
       row_number() OVER (PARTITION BY course_id, assignment_id, user_id ORDER BY slot_no)
           AS review_no,
       slot_no, assessor_id, score
FROM student_slots WHERE score IS NOT NULL
