WITH
stored AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, user_id, workflow_state,
           fetched_at AS as_of, 'kept' AS origin
    FROM peer_reviews WHERE assessor_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id)
),
applied AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, e.user_id, e.workflow_state, event_time,
           CASE WHEN as_of IS NULL THEN 'inserted' ELSE 'updated' END
    FROM latest_events e LEFT JOIN stored USING (course_id, assignment_id, assessor_id, asset_id)
    WHERE as_of IS NULL OR event_time > as_of
)
SELECT * FROM stored ANTI JOIN applied USING (course_id, assignment_id, assessor_id, asset_id)
UNION ALL
SELECT * FROM applied WHERE workflow_state <> 'deleted'
