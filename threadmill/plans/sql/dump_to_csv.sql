SELECT * EXCLUDE (row_no) FROM newer_csv
