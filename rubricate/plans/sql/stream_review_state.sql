SELECT course_id, assignment_id, assessor_id, asset_id, event_id, user_id, workflow_state,
       event_time
FROM latest_events WHERE workflow_state <> 'deleted'
