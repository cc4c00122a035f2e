SELECT post_id AS PostId, post_type_id AS PostTypeId, creation_date AS CreationDate, owner_user_id AS UserId,
    tags AS Tags, parent_id AS ParentId, badge_count AS Badges, view_count AS ViewCount, p.site AS SourceId
FROM qa_posts p LEFT JOIN badges_of b ON b.site = p.site AND b.user_id = p.owner_user_id
