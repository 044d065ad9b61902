SELECT * FROM criteria
