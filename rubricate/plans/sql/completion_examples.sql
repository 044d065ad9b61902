SELECT seq, course_id, assignment_id, assessor_id,
       workflow_state IS NOT DISTINCT FROM 'completed' AS completed, assessor_id % 5 = 0 AS held_out
FROM peer_reviews JOIN deadlines USING (course_id, assignment_id)
WHERE assessor_id IS NOT NULL
