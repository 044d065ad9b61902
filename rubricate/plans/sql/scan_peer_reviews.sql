SELECT * FROM peer_reviews
