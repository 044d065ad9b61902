SELECT * EXCLUDE (comments) FROM column_cells
