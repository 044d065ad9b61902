SELECT course_id, rubric_id, criterion_id, points_header AS header FROM criterion_headers
WHERE criterion_pos IS NOT NULL
