SELECT p.site, p.post_id, p.owner_user_id AS user_id,
    (
        SELECT count(*) FROM post e
        WHERE e.site = p.site AND e.owner_user_id = p.owner_user_id AND e.created < p.created
    ) AS earlier_posts,
    (
        SELECT count(badge_id) FROM badge b
        WHERE b.site = p.site AND b.user_id = p.owner_user_id AND awarded < p.created
    ) AS earlier_badges,
    (
        SELECT count(*) FROM vote v JOIN post e USING (site, post_id)
        WHERE e.site = p.site AND e.owner_user_id = p.owner_user_id AND vote_type_id = '2'
            AND v.created::DATE < p.created::DATE
    ) AS earlier_upvotes,
    p.created::DATE - joined::DATE AS account_age_days
FROM post p LEFT JOIN account u ON u.site = p.site AND u.user_id = p.owner_user_id
WHERE p.owner_user_id IS NOT NULL AND p.created IS NOT NULL
