SELECT site, post_id, count(*) FILTER (vote_type_id = '1') AS acceptance,
    count(*) FILTER (vote_type_id = '2') AS upvotes, count(*) FILTER (vote_type_id = '3') AS downvotes
FROM (SELECT DISTINCT * FROM qa_votes) WHERE post_id IS NOT NULL GROUP BY ALL
