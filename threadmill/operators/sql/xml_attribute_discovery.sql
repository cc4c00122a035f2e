SELECT site, file_name, attribute_name, count(*) AS present_count, count(*) FILTER (text = '') AS empty_count,
    file_records
FROM (
    SELECT site, file_name, file_records, unnest(map_keys(a)) AS attribute_name, unnest(map_values(a)) AS text
    FROM (SELECT *, count(*) OVER (PARTITION BY site, file_name) AS file_records FROM record)
)
GROUP BY ALL
