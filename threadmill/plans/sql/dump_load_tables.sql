SELECT site, file_name, if(record_count IS NULL, 'missing', 'loaded') AS status, record_count, malformed_count
FROM (SELECT site, unnest((SELECT list(file_name) FROM dump_file)) AS file_name FROM dump_lines GROUP BY site)
LEFT JOIN (
    SELECT site, file_name, count(*) FILTER (kind = 'record') AS record_count,
        count(*) FILTER (kind = 'malformed') AS malformed_count
    FROM line GROUP BY ALL
) USING (site, file_name)
