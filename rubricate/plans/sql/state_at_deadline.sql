SELECT course_id, assignment_id, assessor_id, count(*) AS owed,
       count(*) FILTER (state = 'completed') AS on_time,
       count(*) FILTER (state <> 'completed' AND done_later) AS late,
       count(*) FILTER (state <> 'completed' AND NOT done_later) AS missed
FROM (SELECT course_id, assignment_id, assessor_id, asset_id,
             last(workflow_state ORDER BY event_time, event_id) FILTER (event_time <= due_at)
                 AS state,
             bool_or(workflow_state = 'completed' AND event_time > due_at) AS done_later
      FROM task_events JOIN deadlines USING (course_id, assignment_id) GROUP BY ALL)
WHERE state <> 'deleted' GROUP BY ALL
