SELECT * EXCLUDE (scored),
       CASE WHEN scored THEN 'scored_not_completed'
            WHEN assessments = 0 THEN 'completed_no_assessment' ELSE 'completed_no_score'
       END AS conflict
FROM (SELECT seq, course_id, assignment_id, assessor_id, asset_id, workflow_state,
             count(page_id) AS assessments, count(*) FILTER (isfinite(score)) > 0 AS scored
      FROM slots WHERE rubric_id IS NOT NULL GROUP BY ALL)
WHERE scored = (workflow_state IS DISTINCT FROM 'completed')
