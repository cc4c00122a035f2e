SELECT download_link, platform_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    count(DISTINCT page_id) AS page_count
FROM download GROUP BY ALL
