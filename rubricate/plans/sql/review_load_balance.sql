WITH
roles AS (
    SELECT course_id, assignment_id, unnest(['given', 'received']) AS direction,
           unnest([assessor_id, user_id]) AS id, seq AS review
    FROM peer_reviews
),
loads AS (
    SELECT course_id, assignment_id, direction, id, count(review) AS n
    FROM (SELECT DISTINCT course_id, assignment_id, direction FROM roles)
    JOIN students USING (course_id)
    LEFT JOIN roles USING (course_id, assignment_id, direction, id)
    GROUP BY ALL
)
SELECT course_id, assignment_id, direction, count(*) AS students,
       count(*) FILTER (n = 0) AS without_reviews, min(n) AS min_load, max(n) AS max_load,
       avg(n) AS mean_load, first(n ORDER BY alike DESC, n) AS usual_load
FROM (SELECT *, count(*) OVER (PARTITION BY course_id, assignment_id, direction, n) AS alike
      FROM loads)
GROUP BY ALL
