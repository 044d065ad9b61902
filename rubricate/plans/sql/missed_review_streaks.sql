WITH turns AS (
    SELECT *, count(*) OVER (PARTITION BY course_id, user_id) AS last_turn,
           row_number() OVER (PARTITION BY course_id, user_id
                              ORDER BY due_at NULLS LAST, assignment_id) AS turn
    FROM workload LEFT JOIN deadlines USING (course_id, assignment_id)
)
SELECT course_id, user_id AS assessor_id, arg_min(assignment_id, turn) AS first_assignment_id,
       arg_max(assignment_id, turn) AS last_assignment_id, count(*) AS assignments,
       sum(num_assigned)::BIGINT AS reviews_missed, bool_or(turn = last_turn) AS ongoing
FROM (SELECT *, turn - row_number() OVER (PARTITION BY course_id, user_id ORDER BY turn) AS streak
      FROM turns WHERE num_completed = 0)
GROUP BY course_id, user_id, streak HAVING count(*) >= 2
