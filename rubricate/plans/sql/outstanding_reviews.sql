SELECT course_id, assessor_id, name, login_id, count(*) AS outstanding, min(due_at) AS earliest_due,
       list(asset_id ORDER BY due_at NULLS LAST, assignment_id, asset_id) AS asset_ids
FROM (SELECT * FROM peer_reviews
      QUALIFY seq = max(seq) OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id))
JOIN (SELECT course_id, id AS assessor_id, name, login_id FROM students)
    USING (course_id, assessor_id)
LEFT JOIN deadlines USING (course_id, assignment_id)
WHERE workflow_state IS DISTINCT FROM 'completed' GROUP BY ALL
