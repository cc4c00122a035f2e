SELECT * EXCLUDE (row_no) FROM newer_csv WHERE SourceId IN (SELECT platform_name FROM entry WHERE reached)
