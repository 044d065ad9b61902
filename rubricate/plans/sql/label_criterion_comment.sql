SELECT course_id, rubric_id, criterion_id, comment_header AS header FROM criterion_headers
