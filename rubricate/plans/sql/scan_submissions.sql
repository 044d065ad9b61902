SELECT * EXCLUDE (submitter, submission_comments), submitter.name,
       [c.comment FOR c IN submission_comments] AS comments
FROM submissions
