SELECT count(*) AS link_count, count(DISTINCT href) AS distinct_links, count(DISTINCT page_id) AS page_count
FROM download
