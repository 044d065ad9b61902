SELECT course_id, assignment_id, assessor_id, asset_id, row_number() OVER periods AS version,
       workflow_state, event_time AS valid_from, lead(event_time) OVER periods AS valid_to
FROM (SELECT * FROM task_events
      QUALIFY workflow_state IS DISTINCT FROM lag(workflow_state) OVER (
          PARTITION BY course_id, assignment_id, assessor_id, asset_id
          ORDER BY event_time, event_id))
WINDOW periods AS (PARTITION BY course_id, assignment_id, assessor_id, asset_id
                   ORDER BY event_time, event_id)
