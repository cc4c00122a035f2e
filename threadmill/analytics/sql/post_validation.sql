SELECT p.site, p.post_id, unnest(list_filter([
    if(NOT coalesce(regexp_full_match(p.post_type_id, '[1-9][0-9]*'), false), 'bad_type', NULL),
    if(p.created IS NULL, 'bad_time', NULL),
    if(p.view_count IS NOT NULL AND p.views IS NULL, 'bad_views', NULL),
    if(p.post_type_id = '2' AND q.post_id IS NULL, 'no_question', NULL),
    if(p.post_type_id = '2' AND p.created < q.created, 'before_question', NULL)
], lambda name: name IS NOT NULL)) AS rule_name
FROM post p LEFT JOIN question q ON q.site = p.site AND q.post_id = p.parent_id
