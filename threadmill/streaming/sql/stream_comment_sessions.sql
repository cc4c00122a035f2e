WITH instant AS (
    SELECT site, user_id, created, count(*) AS comments,
        created > lag(created) OVER (PARTITION BY site, user_id ORDER BY created) + INTERVAL 30 MINUTE AS after_pause
    FROM remark WHERE user_id IS NOT NULL AND created IS NOT NULL GROUP BY site, user_id, created
)
SELECT site, user_id, min(created) AS first_at, max(created) AS last_at, sum(comments)::BIGINT AS comment_count
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY site, user_id ORDER BY created) AS pauses FROM instant)
GROUP BY site, user_id, pauses
