SELECT *, share - median_share AS deviation
FROM (SELECT assessor_id, asset_id, course_id, assignment_id, count(*) OVER w AS ratings, share,
             median(share) OVER w AS median_share
      FROM shares WINDOW w AS (PARTITION BY course_id, assignment_id, asset_id))
WHERE ratings >= 3 AND abs(share - median_share) > 0.25 + 1e-9
