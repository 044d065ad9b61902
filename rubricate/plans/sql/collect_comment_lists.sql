SELECT submission_id, author_id, user_id, comments, to_json(comments)::VARCHAR AS cell
FROM comment_lists
