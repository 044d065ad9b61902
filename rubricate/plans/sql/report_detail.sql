SELECT seq, match_no, course_id, assignment_id, user_id, assessor_id, state, assessor, assessee,
       total_score, CASE WHEN match_no > 0 THEN points_possible END AS points_possible,
       criterion_points
FROM detail
