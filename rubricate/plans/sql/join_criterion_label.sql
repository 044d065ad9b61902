SELECT page_id, assessment_pos, item_pos, criterion_id, points_header AS header
FROM items JOIN criterion_headers USING (course_id, rubric_id, criterion_id)
