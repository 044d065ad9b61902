SELECT s.id AS submission_id, s.course_id, s.assignment_id, s.user_id,
       count(DISTINCT assessor_id) AS assigned_reviewers,
       count(DISTINCT assessor_id) FILTER (r.workflow_state = 'completed') AS completed_reviewers,
       CASE WHEN count(DISTINCT assessor_id) < 2 THEN 'assign' ELSE 'remind' END AS remedy
FROM (SELECT * FROM submissions SEMI JOIN peer_reviews USING (course_id, assignment_id)) s
LEFT JOIN peer_reviews r
    ON r.course_id = s.course_id AND r.assignment_id = s.assignment_id AND r.asset_id = s.id
   AND r.assessor_id <> s.user_id
WHERE s.workflow_state IN ('submitted', 'graded', 'pending_review')
GROUP BY ALL HAVING completed_reviewers < 2
