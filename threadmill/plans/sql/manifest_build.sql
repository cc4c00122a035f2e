SELECT row_number() OVER (ORDER BY page_id, link_no) AS entry_no, page_id, download_link, platform_name FROM download
