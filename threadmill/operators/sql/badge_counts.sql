SELECT site, user_id, badge_count FROM badges_of
