SELECT table_name, site, record_id, count(*) AS row_count, count(DISTINCT cells) AS version_count
FROM (
    SELECT 'qa_posts' AS table_name, site, post_id AS record_id, list_value(*COLUMNS(*)) AS cells FROM qa_posts
    UNION ALL SELECT 'qa_users', site, user_id, list_value(*COLUMNS(*)) FROM qa_users
    UNION ALL SELECT 'qa_votes', site, vote_id, list_value(*COLUMNS(*)) FROM qa_votes
    UNION ALL SELECT 'qa_comments', site, comment_id, list_value(*COLUMNS(*)) FROM qa_comments
    UNION ALL SELECT 'qa_badges', site, badge_id, list_value(*COLUMNS(*)) FROM qa_badges
)
WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
