SELECT * FROM faults
