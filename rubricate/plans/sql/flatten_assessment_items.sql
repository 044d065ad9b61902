SELECT page_id, assessment_pos, item_pos, rubric_id, assessor_id, artifact_id, criterion_id,
       criterion_pos, description, max_points, points, comments, superseded
FROM items LEFT JOIN criteria USING (course_id, rubric_id, criterion_id)
