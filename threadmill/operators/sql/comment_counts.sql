SELECT site, post_id, comment_count FROM comments_of
