WITH
stale AS (
    SELECT DISTINCT course_id, assignment_id, true AS is_stale
    FROM review_events
    LEFT JOIN (SELECT course_id, assignment_id, min(fetched_at) AS exported_at FROM peer_reviews
               GROUP BY ALL) USING (course_id, assignment_id)
    WHERE exported_at IS NULL OR event_time > exported_at
),
stored AS (
    SELECT * FROM peer_reviews WHERE assessor_id IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id)
),
applied AS (
    SELECT course_id, assignment_id, assessor_id, asset_id, e.workflow_state
    FROM latest_events e LEFT JOIN stored USING (course_id, assignment_id, assessor_id, asset_id)
    WHERE fetched_at IS NULL OR event_time > fetched_at
),
updated AS (
    SELECT * FROM peer_reviews ANTI JOIN stale USING (course_id, assignment_id)
    UNION ALL BY NAME
    SELECT * FROM (
        SELECT * FROM stored ANTI JOIN applied USING (course_id, assignment_id, assessor_id, asset_id)
        UNION ALL BY NAME
        SELECT * FROM applied WHERE workflow_state <> 'deleted'
    ) SEMI JOIN stale USING (course_id, assignment_id)
),
details AS (
    SELECT course_id, assignment_id, count(*) AS detail_rows,
           count(*) FILTER (workflow_state = 'completed') AS completed_rows,
           count(score) AS scored_rows
    FROM updated
    LEFT JOIN assignment_rubrics USING (course_id, assignment_id)
    LEFT JOIN (SELECT *, artifact_id AS asset_id FROM assessments)
        USING (course_id, rubric_id, assessor_id, asset_id)
    GROUP BY ALL
),
overviews AS (
    SELECT course_id, assignment_id, count(DISTINCT roster_seq) AS overview_rows,
           count(asset_id) AS assigned_sum,
           count(*) FILTER (workflow_state = 'completed') AS completed_sum
    FROM (SELECT course_id, seq AS roster_seq, id AS assessor_id FROM student_rows)
    JOIN catalogue USING (course_id)
    LEFT JOIN updated USING (course_id, assignment_id, assessor_id)
    GROUP BY ALL
),
filed_before AS (
    SELECT course_id, assignment_id, true AS had
    FROM catalogue ANTI JOIN faults USING (course_id, assignment_id)
),
filed_after AS (
    SELECT * FROM details JOIN overviews USING (course_id, assignment_id)
    ANTI JOIN (FROM faults WHERE fault <> 'no_reviews') USING (course_id, assignment_id)
)
SELECT course_id, assignment_id,
       CASE WHEN is_stale IS NULL THEN 'kept' WHEN had IS NULL THEN 'added'
            WHEN detail_rows IS NULL THEN 'removed' ELSE 'replaced' END AS action,
       detail_rows, completed_rows, scored_rows, overview_rows, assigned_sum, completed_sum
FROM (FROM filed_before FULL JOIN filed_after USING (course_id, assignment_id))
LEFT JOIN stale USING (course_id, assignment_id)
