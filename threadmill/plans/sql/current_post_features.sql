SELECT * EXCLUDE (row_no) FROM newer_feature
UNION ALL
SELECT * FROM loaded_feature WHERE SourceId NOT IN (SELECT site FROM complete_site)
