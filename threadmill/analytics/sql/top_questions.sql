SELECT site, (row_number() OVER (PARTITION BY site ORDER BY views DESC, post_id))::INTEGER AS view_rank, post_id, title,
    views AS view_count, upvotes, downvotes
FROM question LEFT JOIN votes_of USING (site, post_id)
WHERE views IS NOT NULL QUALIFY view_rank <= 10
