SELECT seq, to_json(submission_comments)::VARCHAR AS cell FROM detail WHERE match_no <= 1
