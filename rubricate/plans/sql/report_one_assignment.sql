SELECT course_id, assignment_id, row_number() OVER (ORDER BY seq, match_no) AS row_no, user_id,
       assessor_id, nullif(state, '') AS state, nullif(assessor, '') AS assessor,
       nullif(assessee, '') AS assessee, total_score
FROM detail
SEMI JOIN (SELECT course_id, assignment_id FROM peer_reviews GROUP BY course_id, assignment_id
           ORDER BY count(*) DESC, course_id, assignment_id LIMIT 1)
    USING (course_id, assignment_id)
ANTI JOIN faults USING (course_id, assignment_id)
