SELECT * EXCLUDE (num_completed) FROM workload
