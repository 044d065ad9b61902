SELECT seq, course_id, assignment_id, assessor_id, asset_id, user_id, workflow_state AS state
FROM peer_reviews
