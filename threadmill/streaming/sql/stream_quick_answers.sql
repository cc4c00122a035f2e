SELECT a.site, a.post_id AS answer_id, q.post_id AS question_id, epoch_ms(a.created) - epoch_ms(q.created) AS delay_ms
FROM answer a JOIN question q ON q.site = a.site AND q.post_id = a.parent_id
WHERE a.created BETWEEN q.created AND q.created + INTERVAL 24 HOUR
