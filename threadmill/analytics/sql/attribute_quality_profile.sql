SELECT table_name, site, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    count(*) FILTER (cell = '') AS empty_count, count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length
FROM (
    SELECT 'qa_posts' AS table_name, *
    FROM qa_posts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (site))))
    UNION ALL SELECT 'qa_users', * FROM qa_users UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (site))))
    UNION ALL SELECT 'qa_votes', * FROM qa_votes UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (site))))
    UNION ALL SELECT 'qa_badges', * FROM qa_badges UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (site))))
    UNION ALL SELECT 'qa_comments', *
    FROM qa_comments UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (site))))
)
GROUP BY ALL
