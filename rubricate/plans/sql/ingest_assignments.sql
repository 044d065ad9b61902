SELECT a.course_id, a.assignment_id, c.body ->> 'name' AS course_name,
       a.body ->> 'name' AS assignment_name, a.linked AS rubric_id,
       r.body IS NOT NULL AS has_rubric,
       (r.body ->> 'points_possible')::DOUBLE AS points_possible,
       CASE json_type(r.body, 'data') WHEN 'ARRAY' THEN json_array_length(r.body, 'data')::BIGINT
       END AS criteria_count,
       CASE json_type(r.body, 'assessments')
            WHEN 'ARRAY' THEN json_array_length(r.body, 'assessments')::BIGINT
       END AS assessment_count
FROM (SELECT *, (body ->> '$.rubric_settings.id')::BIGINT AS linked FROM responses
      WHERE endpoint = 'assignment') a
LEFT JOIN responses c ON c.endpoint = 'course' AND c.course_id = a.course_id
LEFT JOIN responses r ON r.course_id = a.course_id AND r.rubric_id = a.linked
