SELECT * FROM given_score_csv SEMI JOIN submissions USING (course_id, assignment_id)
