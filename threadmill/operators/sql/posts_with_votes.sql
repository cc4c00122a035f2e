SELECT post_id AS PostId, post_type_id AS PostTypeId, creation_date AS CreationDate, owner_user_id AS UserId,
    tags AS Tags, parent_id AS ParentId, acceptance AS Acceptance, upvotes AS Upvotes, downvotes AS Downvotes,
    view_count AS ViewCount, site AS SourceId
FROM qa_posts LEFT JOIN votes_of USING (site, post_id)
