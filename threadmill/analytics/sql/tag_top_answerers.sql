SELECT site, tag,
    (row_number() OVER (PARTITION BY site, tag ORDER BY score DESC, answer_count DESC, user_id))::INTEGER
        AS expert_rank,
    user_id, score, answer_count
FROM (
    SELECT a.site, tag, a.owner_user_id AS user_id, sum(up - down)::BIGINT AS score, count(*) AS answer_count
    FROM received a JOIN question_tag q ON q.site = a.site AND q.post_id = a.parent_id
    WHERE a.post_type_id = '2' AND a.owner_user_id IS NOT NULL GROUP BY ALL
)
QUALIFY expert_rank <= 3
