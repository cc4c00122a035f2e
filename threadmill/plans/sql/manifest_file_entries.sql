SELECT place AS entry_no, nullif(download_link, '') AS download_link, nullif(platform_name, '') AS platform_name
FROM entry
