SELECT p.*, (SELECT arg_min_null(enrollment_type, seq) FROM course_users u
             WHERE u.course_id = p.course_id AND u.id = p.person_id) AS other_role
FROM (SELECT course_id, person_id, count(*) FILTER (gives) AS as_assessor,
             count(*) FILTER (NOT gives) AS as_assessee,
             count(DISTINCT assignment_id) AS assignments
      FROM (SELECT course_id, assignment_id, unnest([assessor_id, user_id]) AS person_id,
                   unnest([true, false]) AS gives
            FROM peer_reviews)
      WHERE person_id IS NOT NULL GROUP BY ALL) p
ANTI JOIN students s ON s.course_id = p.course_id AND s.id = p.person_id
