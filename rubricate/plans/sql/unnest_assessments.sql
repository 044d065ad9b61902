SELECT * EXCLUDE (items) FROM assessments
