SELECT course_id, rubric_id, points_possible, data AS criteria, page_id, assessments
FROM (SELECT *, id AS rubric_id FROM rubrics) LEFT JOIN assessment_pages USING (course_id, rubric_id)
