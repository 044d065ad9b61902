SELECT page_id, assessment_pos, course_id, rubric_id, assessor_id, artifact_id,
       count(*) AS item_count,
       list(criterion_id ORDER BY item_pos) FILTER (invalid) AS invalid_criteria
FROM items GROUP BY ALL HAVING bool_or(invalid)
