SELECT post_id AS PostId, post_type_id AS PostTypeId, creation_date AS CreationDate, owner_user_id AS UserId,
    tags AS Tags, comment_count AS Comments, parent_id AS ParentId, view_count AS ViewCount, site AS SourceId
FROM qa_posts LEFT JOIN comments_of USING (site, post_id)
