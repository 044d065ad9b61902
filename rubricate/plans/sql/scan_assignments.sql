SELECT * EXCLUDE (label) FROM catalogue
