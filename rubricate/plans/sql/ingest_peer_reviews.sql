SELECT course_id, assignment_id, row_no, (record ->> 'user_id')::BIGINT AS user_id,
       (record ->> 'assessor_id')::BIGINT AS assessor_id,
       (record ->> 'asset_id')::BIGINT AS asset_id, record ->> 'workflow_state' AS workflow_state
FROM listed_records WHERE endpoint = 'peer_reviews'
