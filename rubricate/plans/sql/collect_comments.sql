SELECT * FROM comment_lists
