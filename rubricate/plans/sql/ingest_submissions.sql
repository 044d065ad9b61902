SELECT course_id, assignment_id, row_no, (record ->> 'id')::BIGINT AS submission_id,
       (record ->> 'user_id')::BIGINT AS user_id, record ->> '$.user.name' AS user_name,
       nullif((record ->> 'score')::DOUBLE, 'NaN'::DOUBLE) AS score,
       record ->> 'workflow_state' AS workflow_state,
       [json_extract_string(c, 'author_id')::BIGINT FOR c IN thread] AS comment_authors,
       [json_extract_string(c, 'comment') FOR c IN thread] AS comment_texts
FROM (SELECT *, record -> '$.submission_comments[*]' AS thread FROM listed_records)
WHERE endpoint = 'submissions'
