SELECT * FROM given_scores
