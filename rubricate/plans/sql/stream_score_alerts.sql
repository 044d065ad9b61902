SELECT page_id, assessment_pos, unnest([name FOR name IN [
           CASE WHEN score = 0 THEN 'zero_score' END,
           CASE WHEN score IS NULL THEN 'missing_score' END,
           CASE WHEN isfinite(score) AND isfinite(points_possible) AND score > points_possible
                THEN 'over_maximum' END,
           CASE WHEN len([i FOR i IN items IF i.points IS NULL]) > 0 THEN 'invalid_points' END
       ] IF name IS NOT NULL]) AS alert,
       a.course_id, rubric_id, assessor_id, artifact_id, score
FROM assessments a LEFT JOIN rubrics r ON r.course_id = a.course_id AND r.id = a.rubric_id
