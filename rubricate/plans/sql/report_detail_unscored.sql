SELECT seq, course_id, assignment_id, user_id, assessor_id, state, assessor, assessee,
       CASE WHEN rubric_id IS NULL THEN 'no_rubric' ELSE 'no_assessments' END AS reason
FROM detail WHERE has_assessments IS NOT TRUE
