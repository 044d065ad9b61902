SELECT course_id, assignment_id, asset_id, count(*) AS ratings, max(share) - min(share) AS spread,
       min(score) AS low_score, max(score) AS high_score,
       first(assessor_id ORDER BY score, assessor_id) AS low_assessor_id,
       first(assessor_id ORDER BY score DESC, assessor_id) AS high_assessor_id
FROM shares GROUP BY ALL HAVING spread > 0.3 + 1e-9
