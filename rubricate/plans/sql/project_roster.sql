SELECT seq AS roster_seq, course_id, id AS user_id, name, sis_user_id FROM student_rows
