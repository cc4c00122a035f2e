SELECT site, file_name, row_number() OVER (PARTITION BY site, file_name ORDER BY line_id) AS line_no, kind,
    regexp_replace(line_text, '^\x{FEFF}', '') AS raw_text
FROM line QUALIFY kind <> 'record'
