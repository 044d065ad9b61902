SELECT seq AS roster_seq, course_id, id AS user_id, name, short_name, sortable_name, login_id,
       sis_user_id, created_at
FROM student_rows
