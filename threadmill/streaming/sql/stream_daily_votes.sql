SELECT site, created::DATE AS vote_date, count(*) AS vote_count, count(*) FILTER (vote_type_id = '1') AS acceptance,
    count(*) FILTER (vote_type_id = '2') AS upvotes, count(*) FILTER (vote_type_id = '3') AS downvotes
FROM vote WHERE created IS NOT NULL GROUP BY ALL
