SELECT * FROM detail_csv
