SELECT * EXCLUDE (points) FROM column_cells
