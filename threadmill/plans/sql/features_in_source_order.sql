SELECT * FROM newer_csv
