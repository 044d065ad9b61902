WITH
tasks AS (
    SELECT * FROM slots WHERE assessor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY course_id, assignment_id, assessor_id, asset_id
                               ORDER BY match_no DESC) = 1
),
rubric_counts AS (
    SELECT page_id, assessment_pos,
           sum(len(regexp_extract_all(comments, '[^ \t\r\n]+'))) AS in_rubric
    FROM items GROUP BY ALL
),
thread_counts AS (
    SELECT submission_id AS asset_id, author_id AS assessor_id,
           sum(len(regexp_extract_all(comment_text, '[^ \t\r\n]+'))) AS in_thread
    FROM thread_comments GROUP BY ALL
)
SELECT course_id, assignment_id, assessor_id, count(*) AS tasks,
       count(*) FILTER (in_rubric > 0 OR in_thread > 0) AS tasks_with_feedback,
       coalesce(sum(in_rubric), 0)::BIGINT AS rubric_words,
       coalesce(sum(in_thread), 0)::BIGINT AS comment_words
FROM tasks
LEFT JOIN rubric_counts USING (page_id, assessment_pos)
LEFT JOIN thread_counts USING (asset_id, assessor_id)
GROUP BY ALL
