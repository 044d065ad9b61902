SELECT course_id, assignment_id, r.rubric_id, has_assessments IS TRUE AS has_assessments
FROM catalogue LEFT JOIN assignment_rubrics r USING (course_id, assignment_id)
