SELECT seq, page_id, assessment_pos, course_id, assignment_id, assessor_id, asset_id, score
FROM slots
