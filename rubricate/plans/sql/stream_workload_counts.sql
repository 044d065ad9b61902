SELECT course_id, assignment_id, assessor_id AS user_id, name,
       count(*) FILTER (workflow_state <> 'deleted') AS num_assigned,
       count(*) FILTER (workflow_state = 'completed') AS num_completed
FROM (SELECT course_id, id AS assessor_id, name FROM students)
JOIN catalogue USING (course_id)
LEFT JOIN latest_events USING (course_id, assignment_id, assessor_id)
GROUP BY course_id, assignment_id, assessor_id, name
