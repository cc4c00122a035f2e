SELECT site, file_name, count(*) FILTER (kind = 'record') AS record_count,
    count(*) FILTER (kind = 'envelope') AS envelope_count, count(*) FILTER (kind = 'malformed') AS malformed_count
FROM line JOIN dump_file USING (file_name) GROUP BY ALL
