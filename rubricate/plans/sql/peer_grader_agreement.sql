SELECT course_id, assignment_id, count(*) AS submissions, avg(peer - grader) AS mean_gap,
       avg(abs(peer - grader)) AS mean_abs_gap,
       CASE WHEN count(*) >= 3 AND least(var_pop(peer), var_pop(grader)) >= 1e-12
            THEN corr(peer, grader) END AS correlation
FROM (SELECT *, score / points_possible AS grader FROM graded)
JOIN (SELECT asset_id, avg(share) AS peer FROM shares GROUP BY ALL) USING (asset_id)
GROUP BY ALL
