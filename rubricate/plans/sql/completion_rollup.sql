WITH levelled AS (
    SELECT unnest(['assignment', 'course', 'all']) AS level,
           unnest([course_id, course_id, NULL]) AS course_id,
           unnest([assignment_id, NULL, NULL]) AS assignment_id,
           assessor_id, workflow_state IS NOT DISTINCT FROM 'completed' AS done
    FROM peer_reviews
)
SELECT level, course_id, assignment_id, count(*) AS assigned, count(*) FILTER (done) AS completed,
       avg(done::INT) AS completion_rate, count(DISTINCT assessor_id) AS reviewers,
       count(DISTINCT assessor_id) - count(DISTINCT assessor_id) FILTER (NOT done)
           AS finished_reviewers
FROM levelled GROUP BY ALL
