SELECT course_id, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (workflow_state = 'assigned') AS assigned,
       count(*) FILTER (workflow_state = 'completed') AS completed,
       count(*) FILTER (workflow_state = 'deleted') AS deleted,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(event_time) > 3600000000) AS late_events
FROM (SELECT DISTINCT * FROM review_events) GROUP BY ALL
