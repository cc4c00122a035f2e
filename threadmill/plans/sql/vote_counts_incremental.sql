WITH delivered AS (
    SELECT site, a['Id'] AS vote_id, a['PostId'] AS post_id, a['VoteTypeId'] AS vote_type_id
    FROM record WHERE file_name = 'Votes.xml' AND a['Id'] IS NOT NULL
)
SELECT site, post_id, count(*) FILTER (vote_type_id = '1') AS acceptance,
    count(*) FILTER (vote_type_id = '2') AS upvotes, count(*) FILTER (vote_type_id = '3') AS downvotes,
    count(*) FILTER (is_new) AS new_votes
FROM (
    SELECT site, post_id, vote_type_id, false AS is_new FROM qa_votes
    UNION ALL
    SELECT site, post_id, vote_type_id, true FROM delivered ANTI JOIN qa_votes USING (site, vote_id)
)
WHERE post_id IS NOT NULL GROUP BY ALL
