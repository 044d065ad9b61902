SELECT *, (epoch_us(completed_at) - epoch_us(assigned_at)) // 1000000 AS turnaround_seconds
FROM (SELECT c.event_id, course_id, assignment_id, assessor_id, asset_id,
             max(a.event_time) AS assigned_at, c.event_time AS completed_at
      FROM task_events c JOIN task_events a USING (course_id, assignment_id, assessor_id, asset_id)
      WHERE c.workflow_state = 'completed' AND a.workflow_state = 'assigned'
        AND (a.event_time, a.event_id) < (c.event_time, c.event_id)
        AND epoch_us(c.event_time) - epoch_us(a.event_time) <= 720 * 3600000000
      GROUP BY ALL)
