SELECT seq, match_no, course_id, assignment_id, user_id, assessor_id, state, assessor, assessee,
       total_score, criterion_points, criterion_comments, submission_comments
FROM detail
