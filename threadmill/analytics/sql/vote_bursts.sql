WITH daily AS (
    SELECT site, post_id, p.created::DATE AS posted, v.created::DATE AS vote_date, count(*) AS day_votes
    FROM vote v JOIN post p USING (site, post_id) WHERE vote_type_id IN ('2', '3') GROUP BY ALL
)
SELECT * FROM (
    SELECT site, post_id, vote_date, day_votes, (
        SELECT coalesce(sum(e.day_votes), 0)::BIGINT FROM daily e
        WHERE e.site = d.site AND e.post_id = d.post_id AND d.vote_date - e.vote_date BETWEEN 1 AND 30
    ) AS previous_votes
    FROM daily d WHERE day_votes >= 5 AND vote_date - posted > 30
)
WHERE day_votes > previous_votes
