SELECT page_id, assessment_pos, item_pos, rubric_id, assessor_id, artifact_id, criterion_id, points,
       max_points, CASE WHEN points < 0 THEN 'negative' ELSE 'over_maximum' END AS fault
FROM items
LEFT JOIN (SELECT * FROM criteria WHERE isfinite(max_points))
    USING (course_id, rubric_id, criterion_id)
WHERE isfinite(points) AND (points < 0 OR points > max_points)
