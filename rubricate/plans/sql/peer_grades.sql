SELECT id AS submission_id, course_id, assignment_id, user_id, coalesce(len(scores), 0) AS ratings,
       list_avg(scores) AS mean_score, list_median(scores) AS median_score,
       list_avg(CASE WHEN len(scores) >= 4 THEN scores[2:-2] ELSE scores END) AS trimmed_score,
       if(isnan(score), NULL, score) AS grader_score
FROM submissions
LEFT JOIN (SELECT asset_id, list(score ORDER BY score) AS scores FROM ratings GROUP BY ALL)
    ON asset_id = id
