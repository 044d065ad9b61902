SELECT * FROM (
    SELECT course_id, assignment_id, 'peer_review_assessments' AS report, count(*) AS row_count,
           count(score) AS scored_cells
    FROM slots GROUP BY ALL
    UNION ALL
    SELECT course_id, assignment_id, 'peer_review_overview', count(*),
           sum(list_count(received_scores))::BIGINT
    FROM overview GROUP BY ALL
) ANTI JOIN faults USING (course_id, assignment_id)
