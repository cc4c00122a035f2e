SELECT site,
    (SELECT count(*) FROM post WHERE site = s.site) AS post_count,
    (SELECT count(*) FROM question WHERE site = s.site) AS question_count,
    (SELECT count(*) FROM answer WHERE site = s.site) AS answer_count,
    (SELECT count(*) FROM account WHERE site = s.site) AS user_count,
    (SELECT count(*) FROM qa_votes WHERE site = s.site) AS vote_count,
    (SELECT count(*) FROM qa_comments WHERE site = s.site) AS comment_count,
    (SELECT count(badge_id) FROM qa_badges WHERE site = s.site) AS badge_count,
    (
        SELECT avg(EXISTS (FROM answer a WHERE a.site = q.site AND a.parent_id = q.post_id)::INTEGER)
        FROM question q WHERE q.site = s.site
    ) AS answered_share
FROM (
    SELECT site FROM qa_posts UNION SELECT site FROM qa_users UNION SELECT site FROM qa_votes
    UNION SELECT site FROM qa_comments UNION SELECT site FROM qa_badges
) s
