SELECT page_id, assessment_pos, item_pos, points / max_points AS share,
       artifact_id % 5 = 0 AS held_out
FROM items JOIN criteria USING (course_id, rubric_id, criterion_id)
WHERE artifact_id IS NOT NULL AND regexp_matches(comments, '[^ \t\r\n]')
  AND isfinite(max_points) AND max_points > 0 AND points BETWEEN 0 AND max_points
