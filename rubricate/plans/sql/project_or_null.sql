SELECT id AS submission_id, course_id, assignment_id, seq, user_id, submitter.name,
       if(isnan(score), NULL, score) AS score, workflow_state AS grading_workflow_state
FROM submissions
