SELECT site, post_id, parent_id AS question_id, up - down AS score, accepted,
    rank() OVER (PARTITION BY site, parent_id ORDER BY up - down DESC) AS score_rank,
    row_number() OVER (PARTITION BY site, parent_id ORDER BY created NULLS LAST, post_id) AS arrival_no
FROM received a
WHERE post_type_id = '2' AND EXISTS (FROM question q WHERE q.site = a.site AND q.post_id = a.parent_id)
