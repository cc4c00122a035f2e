SELECT site, tag, count(*) AS question_count,
    avg(EXISTS (FROM answer a WHERE a.site = q.site AND a.parent_id = q.post_id)::INTEGER) AS answered_share,
    coalesce(sum(upvotes), 0)::BIGINT AS upvotes, sum(views)::BIGINT AS total_views, median(views) AS median_views
FROM question_tag q LEFT JOIN votes_of USING (site, post_id) GROUP BY site, tag
