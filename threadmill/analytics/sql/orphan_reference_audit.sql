WITH cited AS (
    SELECT site, 'qa_posts.parent_id' AS reference_name, 'post' AS target, parent_id AS id FROM qa_posts
    UNION ALL SELECT site, 'qa_votes.post_id', 'post', post_id FROM qa_votes
    UNION ALL SELECT site, 'qa_comments.post_id', 'post', post_id FROM qa_comments
    UNION ALL SELECT site, 'qa_posts.owner_user_id', 'user', owner_user_id FROM qa_posts
    UNION ALL SELECT site, 'qa_comments.user_id', 'user', user_id FROM qa_comments
    UNION ALL SELECT site, 'qa_badges.user_id', 'user', user_id FROM qa_badges
),
existing AS (
    SELECT site, 'post' AS target, post_id AS id, true AS found FROM qa_posts
    UNION SELECT site, 'user', user_id, true FROM qa_users
)
SELECT site, reference_name, count(*) AS row_count, count(*) - count(id) AS null_rows,
    count(id) FILTER (found IS NULL) AS orphan_rows, count(DISTINCT id) FILTER (found IS NULL) AS orphan_ids
FROM cited LEFT JOIN existing USING (site, target, id) GROUP BY ALL
