SELECT * EXCLUDE (Comments, Acceptance, Upvotes, Downvotes, Badges) FROM loaded_feature
