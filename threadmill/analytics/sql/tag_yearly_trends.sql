WITH yearly AS (
    SELECT site, tag, year(created)::INTEGER AS post_year, count(*) AS question_count
    FROM question_tag WHERE created IS NOT NULL GROUP BY ALL
)
SELECT y.*,
    y.question_count / (SELECT count(*) FROM question WHERE site = y.site AND year(created) = y.post_year)
        AS year_share,
    y.question_count - coalesce(b.question_count, 0) AS count_change,
    rank() OVER (PARTITION BY y.site, y.post_year ORDER BY y.question_count DESC) AS year_rank
FROM yearly y LEFT JOIN yearly b ON b.site = y.site AND b.tag = y.tag AND b.post_year = y.post_year - 1
