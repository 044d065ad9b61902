SELECT endpoint, course_id, assignment_id, rubric_id, page_no::BIGINT AS page_no, fetch_id,
       fetched_at,
       CASE json_type(body) WHEN 'ARRAY' THEN json_array_length(body)::BIGINT ELSE 1 END AS records
FROM responses
