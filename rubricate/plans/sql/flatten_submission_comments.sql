SELECT * FROM thread_comments
