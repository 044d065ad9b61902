WITH
layouts AS (
    SELECT course_id, assignment_id,
           list(if(criterion_pos IS NULL, criterion_id, coalesce(description, 'None'))
                ORDER BY criterion_pos NULLS LAST, criterion_id) AS described
    FROM assignment_rubrics
    JOIN criterion_headers USING (course_id, rubric_id)
    LEFT JOIN criteria USING (course_id, rubric_id, criterion_id, criterion_pos)
    WHERE has_assessments GROUP BY ALL
),
laid_out AS (
    SELECT *, coalesce(described, []) AS layout
    FROM slots
    LEFT JOIN layouts USING (course_id, assignment_id)
    LEFT JOIN column_cells USING (page_id, assessment_pos)
)
SELECT seq, match_no, course_id, assignment_id, user_id, assessor_id,
       min(seq) OVER (PARTITION BY layout) AS layout_id, layout, score AS total_score,
       if(match_no > 0, points_possible, NULL) AS points_possible,
       coalesce(points, [NULL::DOUBLE FOR entry IN layout]) AS points
FROM laid_out
