SELECT r.seq, unnest([name FOR name IN [
           CASE WHEN r.user_id IS NULL OR assessor_id IS NULL THEN 'missing_person' END,
           CASE WHEN r.user_id = assessor_id THEN 'self_review' END,
           CASE WHEN s.id IS NULL THEN 'unknown_submission' END,
           CASE WHEN s.course_id <> r.course_id OR s.assignment_id <> r.assignment_id
                THEN 'wrong_scope' END,
           CASE WHEN s.user_id <> r.user_id THEN 'wrong_owner' END,
           CASE WHEN s.workflow_state = 'unsubmitted' THEN 'not_handed_in' END
       ] IF name IS NOT NULL]) AS fault,
       r.course_id, r.assignment_id, r.user_id, assessor_id, asset_id
FROM peer_reviews r LEFT JOIN submissions s ON s.id = r.asset_id
