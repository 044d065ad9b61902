SELECT * FROM peer_reviews WHERE workflow_state = 'completed'
