SELECT page_id, assessment_pos, course_id, rubric_id,
       row_number() OVER (PARTITION BY course_id, rubric_id ORDER BY page_id, assessment_pos)
           AS assessment_no,
       assessor_id, artifact_id, score, coalesce(len(items), 0) AS item_count
FROM assessments
