SELECT course_id, assignment_id, exported_at, count(DISTINCT event_id) AS new_events,
       count(DISTINCT event_id) FILTER (workflow_state = 'completed') AS new_completions,
       max(event_time) AS last_change
FROM review_events
LEFT JOIN (SELECT course_id, assignment_id, min(fetched_at) AS exported_at FROM peer_reviews
           GROUP BY ALL) USING (course_id, assignment_id)
WHERE exported_at IS NULL OR event_time > exported_at
GROUP BY ALL
