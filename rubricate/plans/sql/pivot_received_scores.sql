SELECT course_id, assignment_id, user_id, list(score ORDER BY seq, match_no) AS received_scores
FROM student_slots GROUP BY ALL
