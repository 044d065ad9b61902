SELECT course_id, assignment_id, asset_id, count(*) AS ratings, avg(score) AS mean_score,
       min(score) AS low_score, max(score) AS high_score
FROM ratings GROUP BY ALL
