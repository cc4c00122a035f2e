WITH band AS (
    SELECT site,
        list_max([start FOR start IN [0, 1, 7, 30, 365] IF start <= greatest(v.created::DATE - p.created::DATE, 0)])
            AS age_from,
        count(*) FILTER (vote_type_id = '2') AS upvotes, count(*) FILTER (vote_type_id = '3') AS downvotes
    FROM vote v JOIN post p USING (site, post_id)
    WHERE vote_type_id IN ('2', '3') AND v.created IS NOT NULL AND p.created IS NOT NULL GROUP BY 1, 2
)
SELECT *, sum(upvotes + downvotes) OVER (PARTITION BY site ORDER BY age_from)
    / sum(upvotes + downvotes) OVER (PARTITION BY site) AS cumulative_share
FROM band
