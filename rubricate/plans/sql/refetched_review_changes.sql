WITH both_sides AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, seq, workflow_state, false AS fetched
    FROM peer_reviews
    UNION ALL
    SELECT course_id, assignment_id, (record ->> 'assessor_id')::BIGINT,
           (record ->> 'asset_id')::BIGINT, row_no, record ->> 'workflow_state', true
    FROM listed_records WHERE endpoint = 'peer_reviews'
)
SELECT course_id, assignment_id, assessor_id, asset_id,
       CASE WHEN bool_and(fetched) THEN 'added' WHEN bool_or(fetched) THEN 'updated'
            ELSE 'removed' END AS change,
       arg_max_null(workflow_state, seq) FILTER (NOT fetched) AS stored_state,
       arg_max_null(workflow_state, seq) FILTER (fetched) AS fetched_state
FROM both_sides
SEMI JOIN (SELECT * FROM listings WHERE endpoint = 'peer_reviews' AND complete)
    USING (course_id, assignment_id)
WHERE assessor_id IS NOT NULL AND asset_id IS NOT NULL
GROUP BY ALL HAVING change <> 'updated' OR stored_state IS DISTINCT FROM fetched_state
