SELECT p.site, owner_user_id AS user_id, count(*) AS post_count,
    count(*) FILTER (post_type_id = '1') AS question_count, count(*) FILTER (post_type_id = '2') AS answer_count,
    count(*) FILTER (post_type_id = '2' AND accepted) AS accepted_answers,
    sum(up)::BIGINT AS upvotes, sum(down)::BIGINT AS downvotes, sum(comments)::BIGINT AS comments_received,
    coalesce(b.badge_count, 0) AS badge_count, reputation, min(created) AS first_post_at, max(created) AS last_post_at
FROM received p
LEFT JOIN account u ON u.site = p.site AND u.user_id = p.owner_user_id
LEFT JOIN badges_of b ON b.site = p.site AND b.user_id = p.owner_user_id
WHERE owner_user_id IS NOT NULL GROUP BY ALL
