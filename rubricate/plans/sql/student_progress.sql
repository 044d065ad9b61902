SELECT course_id, user_id, assignment_id, row_number() OVER w AS step, mean_share,
       mean_share - lag(mean_share) OVER w AS share_change, avg(mean_share) OVER w AS running_mean
FROM (SELECT course_id, user_id, assignment_id, avg(share) AS mean_share FROM shares
      WHERE user_id IS NOT NULL GROUP BY ALL)
LEFT JOIN deadlines USING (course_id, assignment_id)
WINDOW w AS (PARTITION BY course_id, user_id ORDER BY due_at NULLS LAST, assignment_id)
