WITH used AS (
    SELECT q.site, q.post_id, coalesce(badge_count, 0) AS badges, comments, down AS downvotes, reputation,
        up AS upvotes, views
    FROM received q
    JOIN account u ON u.site = q.site AND u.user_id = q.owner_user_id
    LEFT JOIN badges_of b ON b.site = q.site AND b.user_id = q.owner_user_id
    WHERE post_type_id = '1' AND reputation IS NOT NULL AND views IS NOT NULL
),
ranked AS (
    SELECT site, post_id, measure, (rank() OVER by_value + count(*) OVER by_value) / 2 AS mean_rank
    FROM used UNPIVOT (amount FOR measure IN (badges, comments, downvotes, reputation, upvotes, views))
    WINDOW by_value AS (PARTITION BY site, measure ORDER BY amount)
)
SELECT site, a.measure AS measure_a, b.measure AS measure_b, count(*) AS question_count,
    CASE WHEN min(a.mean_rank) < max(a.mean_rank) AND min(b.mean_rank) < max(b.mean_rank)
        THEN round(corr(a.mean_rank, b.mean_rank), 9) END AS correlation
FROM ranked a JOIN ranked b USING (site, post_id) WHERE a.measure < b.measure GROUP BY 1, 2, 3
