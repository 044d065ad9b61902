SELECT seq, course_id, assignment_id,
       row_number() OVER (PARTITION BY course_id, assignment_id ORDER BY seq) AS row_no
FROM peer_reviews
