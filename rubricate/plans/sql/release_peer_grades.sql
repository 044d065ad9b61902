SELECT submission_id, course_id, assignment_id, user_id, ratings, status,
       CASE WHEN status = 'released' THEN mean_share * scale END AS grade
FROM (
    SELECT s.id AS submission_id, s.course_id, s.assignment_id, s.user_id, count(*) AS ratings,
           avg(share) AS mean_share, a.points_possible AS scale,
           CASE WHEN u.id IS NULL THEN 'not_enrolled'
                WHEN s.workflow_state = 'graded' AND isfinite(s.score) THEN 'already_graded'
                WHEN NOT coalesce(isfinite(scale) AND scale > 0, false) THEN 'no_scale'
                WHEN bool_or(share = 0) THEN 'zero_score'
                WHEN min(share) < 0 OR max(share) > 1
                     OR bool_or(len([i FOR i IN r.items IF i.points IS NULL]) > 0)
                    THEN 'invalid_points'
                WHEN max(share) - min(share) > 0.3 + 1e-9 THEN 'inconsistent'
                ELSE 'released' END AS status
    FROM submissions s
    JOIN shares r ON r.asset_id = s.id AND r.assessor_id <> s.user_id
    LEFT JOIN students u ON u.course_id = s.course_id AND u.id = s.user_id
    LEFT JOIN assignments a ON a.course_id = s.course_id AND a.id = s.assignment_id
    GROUP BY s.id, s.course_id, s.assignment_id, s.user_id, s.workflow_state, s.score, u.id,
             a.points_possible
)
