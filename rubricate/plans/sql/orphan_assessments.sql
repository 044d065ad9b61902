SELECT page_id, assessment_pos, course_id, rubric_id, assessor_id, artifact_id, score,
       CASE WHEN assessor_id IS NULL OR artifact_id IS NULL THEN 'null_id'
            WHEN NOT EXISTS (FROM assignment_rubrics r WHERE r.course_id = a.course_id
                             AND r.rubric_id = a.rubric_id) THEN 'unlinked_rubric'
            WHEN NOT EXISTS (FROM students s WHERE s.course_id = a.course_id
                             AND s.id = a.assessor_id) THEN 'not_a_student'
            ELSE 'no_review' END AS reason
FROM assessments a ANTI JOIN matches USING (page_id, assessment_pos)
