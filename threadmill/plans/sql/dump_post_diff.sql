WITH compared AS (
    SELECT site, post_id,
        CASE WHEN o.post_id IS NULL THEN 'added' WHEN n.post_id IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        concat_ws(',',
            if(o.post_type_id IS DISTINCT FROM n.post_type_id, 'post_type_id', NULL),
            if(o.parent_id IS DISTINCT FROM n.parent_id, 'parent_id', NULL),
            if(o.creation_date IS DISTINCT FROM n.creation_date, 'creation_date', NULL),
            if(o.view_count IS DISTINCT FROM n.view_count, 'view_count', NULL),
            if(o.owner_user_id IS DISTINCT FROM n.owner_user_id, 'owner_user_id', NULL),
            if(o.tags IS DISTINCT FROM n.tags, 'tags', NULL),
            if(o.title IS DISTINCT FROM n.title, 'title', NULL)) AS differing
    FROM post o FULL JOIN latest_post n USING (site, post_id)
)
SELECT site, post_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared
WHERE (change_type <> 'changed' OR differing <> '')
    AND site IN (SELECT site FROM dump_lines WHERE file_name = 'Posts.xml')
