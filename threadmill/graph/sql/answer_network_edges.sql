WITH edge AS (
    SELECT a.site, q.owner_user_id AS asker_id, a.owner_user_id AS answerer_id, count(*) AS answer_count,
        count(*) FILTER (accepted) AS accepted_count
    FROM received a JOIN question q ON q.site = a.site AND q.post_id = a.parent_id
    WHERE a.post_type_id = '2' AND a.owner_user_id <> q.owner_user_id GROUP BY ALL
)
SELECT *,
    EXISTS (FROM edge r WHERE r.site = e.site AND r.asker_id = e.answerer_id AND r.answerer_id = e.asker_id)
        AS is_mutual
FROM edge e
