SELECT site, date_trunc('month', created)::DATE AS activity_month,
    count(*) FILTER (kind = 'question') AS question_count, count(*) FILTER (kind = 'answer') AS answer_count,
    count(*) FILTER (kind = 'comment') AS comment_count, count(*) FILTER (kind = 'vote') AS vote_count,
    count(DISTINCT user_id) AS active_users
FROM (
    SELECT site, created, owner_user_id AS user_id, 'question' AS kind FROM question
    UNION ALL SELECT site, created, owner_user_id, 'answer' FROM answer
    UNION ALL SELECT site, created, user_id, 'comment' FROM remark
    UNION ALL SELECT site, created, NULL, 'vote' FROM vote
)
WHERE created IS NOT NULL GROUP BY ALL
