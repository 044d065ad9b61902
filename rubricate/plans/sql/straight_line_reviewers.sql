SELECT course_id, assignment_id, assessor_id, count(*) AS ratings, min(r.score) AS score,
       CASE WHEN min(r.score) = 0 THEN 'zero'
            WHEN bool_and(isfinite(points_possible) AND r.score >= points_possible)
                THEN 'full_marks'
            ELSE 'constant' END AS kind
FROM ratings r GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT r.score) = 1
