SELECT seq, page_id, assessment_pos, course_id, assignment_id, user_id, assessor_id, asset_id,
       CASE WHEN largest IS NULL THEN 'no_points' WHEN largest = 0 THEN 'all_zero'
            ELSE 'points_given' END AS cause,
       others_mean
FROM (SELECT *, list_max([abs(i.points) FOR i IN items IF isfinite(i.points)]) AS largest,
             avg(score) FILTER (isfinite(score) AND score <> 0) OVER (PARTITION BY asset_id)
                 AS others_mean
      FROM matches)
WHERE score = 0
