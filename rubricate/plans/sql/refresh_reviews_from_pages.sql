WITH refetched AS (SELECT * FROM listings WHERE endpoint = 'peer_reviews' AND complete)
SELECT course_id, assignment_id,
       row_number() OVER (PARTITION BY course_id, assignment_id ORDER BY seq) AS row_no,
       user_id, assessor_id, asset_id, workflow_state, false AS refreshed
FROM peer_reviews ANTI JOIN refetched USING (course_id, assignment_id)
UNION ALL
SELECT course_id, assignment_id, row_no, (record ->> 'user_id')::BIGINT,
       (record ->> 'assessor_id')::BIGINT, (record ->> 'asset_id')::BIGINT,
       record ->> 'workflow_state', true
FROM listed_records SEMI JOIN refetched USING (endpoint, course_id, assignment_id)
