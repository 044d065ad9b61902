SELECT * FROM course_users
