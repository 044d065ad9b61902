SELECT id AS submission_id, user_id, submitter.name FROM submissions
