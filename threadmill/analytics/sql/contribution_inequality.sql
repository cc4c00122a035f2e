WITH author AS (
    SELECT site, count(*) AS posts, count(*) OVER (PARTITION BY site) AS n,
        row_number() OVER (PARTITION BY site ORDER BY count(*) DESC) AS place
    FROM post WHERE owner_user_id IS NOT NULL GROUP BY site, owner_user_id
)
SELECT site, n AS author_count, sum(posts)::BIGINT AS post_count,
    sum(posts * (n + 1 - 2 * place)) / (n * sum(posts)) AS gini,
    sum(posts) FILTER (place <= ceil(n / 100)) / sum(posts) AS top_share
FROM author GROUP BY site, n
