SELECT * FROM (
    SELECT course_id, assignment_id, assessor_id, asset_id,
           min(event_time) FILTER (workflow_state = 'assigned') AS assigned_at,
           min(event_time) FILTER (workflow_state = 'assigned') + INTERVAL 168 HOUR AS overdue_at,
           min(event_time) FILTER (workflow_state IN ('completed', 'deleted')) AS resolved_at
    FROM task_events GROUP BY ALL
)
WHERE overdue_at < (SELECT max(event_time) FROM review_events)
  AND (resolved_at IS NULL OR resolved_at > overdue_at)
