WITH
exports AS (
    SELECT course_id, assignment_id, min(fetched_at) AS exported_at FROM peer_reviews GROUP BY ALL
),
listed AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, seq, workflow_state AS listed_state
    FROM peer_reviews WHERE assessor_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id)
),
fed AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, event_id, workflow_state AS feed_state
    FROM task_events JOIN exports USING (course_id, assignment_id) WHERE event_time <= exported_at
    QUALIFY row_number() OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id
                               ORDER BY event_time DESC, event_id DESC) = 1
)
SELECT course_id, assignment_id, assessor_id, asset_id, exported_at, listed_state, feed_state,
       event_id,
       CASE WHEN event_id IS NULL THEN 'not_in_feed'
            WHEN seq IS NULL THEN 'not_listed' ELSE 'state_differs' END AS mismatch
FROM listed
FULL JOIN fed USING (course_id, assignment_id, assessor_id, asset_id)
JOIN exports USING (course_id, assignment_id)
WHERE event_id IS NULL OR feed_state IS DISTINCT FROM if(seq IS NULL, 'deleted', listed_state)
