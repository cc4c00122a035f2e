SELECT q.site, q.post_id, count(a.post_id) AS answer_count, count(DISTINCT a.owner_user_id) AS answerer_count,
    count(*) FILTER (a.accepted) AS accepted_answers,
    epoch_ms(min(a.created)) - epoch_ms(q.created) AS first_answer_ms,
    (q.up + coalesce(sum(a.up), 0))::BIGINT AS thread_upvotes,
    (q.comments + coalesce(sum(a.comments), 0))::BIGINT AS thread_comments
FROM received q LEFT JOIN received a ON a.site = q.site AND a.parent_id = q.post_id AND a.post_type_id = '2'
WHERE q.post_type_id = '1' GROUP BY q.site, q.post_id, q.created, q.up, q.comments
