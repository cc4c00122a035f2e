SELECT site, CASE WHEN up > down THEN 'positive' WHEN up < down THEN 'negative' ELSE 'neutral' END AS reception,
    count(*) AS author_count, count(*) FILTER (returned) AS returned_count, avg(returned::INTEGER) AS return_share
FROM (
    SELECT *, max(created) OVER (PARTITION BY site, owner_user_id) > created AS returned
    FROM received WHERE owner_user_id IS NOT NULL AND created IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site, owner_user_id ORDER BY created, post_id) = 1
)
GROUP BY ALL
