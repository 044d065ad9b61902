WITH numbered AS (
    SELECT course_id, assignment_id, user_id,
           row_number() OVER (PARTITION BY course_id, assignment_id, user_id
                              ORDER BY seq, match_no) AS n,
           coalesce(criterion_comments, []) || coalesce(submission_comments, []) AS texts
    FROM detail WHERE user_id IS NOT NULL
)
SELECT course_id, assignment_id, user_id, count(*) AS entries,
       string_agg('Review ' || n || ': ' || entry, chr(10) ORDER BY n, place) AS sheet
FROM (SELECT *, unnest(texts) AS entry, generate_subscripts(texts, 1) AS place FROM numbered)
WHERE regexp_matches(entry, '[^ \t\r\n]') GROUP BY ALL
