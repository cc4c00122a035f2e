SELECT site, post_id, acceptance, upvotes, downvotes FROM votes_of
