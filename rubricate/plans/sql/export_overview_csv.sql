SELECT * FROM overview_csv
