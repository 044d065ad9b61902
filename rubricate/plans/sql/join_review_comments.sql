SELECT seq, course_id, assignment_id, assessor_id, asset_id, submission_comments
FROM detail WHERE match_no <= 1
