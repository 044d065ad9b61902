SELECT course_id, assignment_id,
       row_number() OVER (ORDER BY nullif(course_name, '') NULLS LAST, course_id,
                                   nullif(assignment_name, '') NULLS LAST, assignment_id) AS row_no,
       nullif(course_name, '') AS course_name, nullif(assignment_name, '') AS assignment_name,
       coalesce(found, []) AS faults,
       CASE WHEN found IS NOT NULL THEN NULL
            WHEN rubric_id IS NULL THEN 'no_rubric'
            WHEN invalid THEN 'invalid_points' END AS warning,
       CASE WHEN found IS NULL THEN label END AS label
FROM (SELECT course_id, assignment_id FROM catalogue
      UNION SELECT course_id, assignment_id FROM peer_reviews)
LEFT JOIN (SELECT id AS course_id, name AS course_name FROM courses) USING (course_id)
LEFT JOIN (SELECT * EXCLUDE (course_name, rubric_id) FROM catalogue) USING (course_id, assignment_id)
LEFT JOIN (SELECT course_id, assignment_id, list(fault ORDER BY fault) AS found FROM faults
           GROUP BY ALL) USING (course_id, assignment_id)
LEFT JOIN assignment_rubrics USING (course_id, assignment_id)
LEFT JOIN (SELECT course_id, rubric_id, bool_or(invalid) AS invalid FROM items GROUP BY ALL)
    USING (course_id, rubric_id)
