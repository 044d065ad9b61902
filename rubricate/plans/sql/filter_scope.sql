SELECT * FROM peer_reviews r
SEMI JOIN busiest_choices c
    ON c.course_id = r.course_id AND coalesce(c.assignment_id = r.assignment_id, true)
