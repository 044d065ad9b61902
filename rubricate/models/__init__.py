"""Models for grade calibration, ranking, prediction, clustering and topic modeling."""
