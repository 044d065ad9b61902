SELECT *, completed / tasks AS completion_rate
FROM (SELECT course_id, assignment_id, day_offset, count(DISTINCT [assessor_id, asset_id]) AS tasks,
             count(DISTINCT [assessor_id, asset_id]) FILTER (
                 workflow_state = 'completed'
                 AND epoch_us(event_time) <= epoch_us(due_at) + day_offset * 86400000000
             ) AS completed
      FROM task_events
      JOIN (SELECT *, unnest(range(-7, 8)) AS day_offset FROM deadlines)
          USING (course_id, assignment_id)
      GROUP BY course_id, assignment_id, day_offset)
