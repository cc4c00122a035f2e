SELECT entry_no, download_link, platform_name FROM entry WHERE reached
