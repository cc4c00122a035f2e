SELECT site, post_id AS Id, line_id, post_type_id AS PostTypeId, parent_id AS ParentId, creation_date AS CreationDate,
    view_count AS ViewCount, owner_user_id AS OwnerUserId, tags AS Tags
FROM latest_post
