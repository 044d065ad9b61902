SELECT * EXCLUDE (num_assigned) FROM workload
