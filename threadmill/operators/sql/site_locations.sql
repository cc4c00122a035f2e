SELECT platform_name AS site, place - 1 AS list_position, reached AS selected,
    'https://example.org/download/dump/' || site || '.com.7z' AS built_url,
    coalesce(nullif(download_link, ''), built_url) AS archive_url,
    '../ZippedFiles/' || site || '.7z' AS archive_path,
    '../UnzippedFiles/' || site AS extract_dir,
    '../Output/' || site || '.csv' AS output_path
FROM entry WHERE platform_name <> ''
QUALIFY place = min(place) OVER (PARTITION BY platform_name)
