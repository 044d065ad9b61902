SELECT course_id, author_id, comment_text, count(DISTINCT submission_id) AS submissions,
       count(*) AS uses
FROM (SELECT *, trim(regexp_replace(lower(written), '[ \t\r\n]+', ' ', 'g'), ' ') AS comment_text
      FROM (SELECT course_id, author_id, submission_id, comment_text AS written
            FROM thread_comments WHERE author_id <> user_id
            UNION ALL SELECT course_id, assessor_id, artifact_id, comments FROM items))
WHERE author_id IS NOT NULL AND submission_id IS NOT NULL AND length(comment_text) >= 20
GROUP BY ALL HAVING count(DISTINCT submission_id) >= 3
