SELECT course_id, user_id, name, coalesce(owed, 0)::BIGINT AS num_assigned,
       coalesce(done, 0)::BIGINT AS num_completed, coalesce(rated, 0) AS assignments_rated,
       peer_share, grader_share
FROM (SELECT course_id, id AS user_id, name FROM students)
LEFT JOIN (SELECT course_id, user_id, sum(num_assigned) AS owed, sum(num_completed) AS done
           FROM workload GROUP BY ALL) USING (course_id, user_id)
LEFT JOIN (SELECT course_id, user_id, count(*) AS rated, avg(mean) AS peer_share
           FROM (SELECT course_id, user_id, assignment_id, avg(share) AS mean FROM shares
                 GROUP BY ALL)
           GROUP BY ALL) USING (course_id, user_id)
LEFT JOIN (SELECT course_id, user_id, sum(score) / sum(points_possible) AS grader_share
           FROM graded GROUP BY ALL) USING (course_id, user_id)
