SELECT n.* EXCLUDE (line_id), if(o.post_id IS NULL, 'inserted', 'matched') AS status
FROM latest_post n LEFT JOIN post o ON o.site = n.site AND o.post_id = n.post_id
UNION ALL
SELECT site, post_id, post_type_id, parent_id, creation_date, view_count, owner_user_id, tags, title,
    if(site IN (SELECT site FROM dump_lines WHERE file_name = 'Posts.xml'), 'vanished', 'kept')
FROM post ANTI JOIN latest_post USING (site, post_id)
