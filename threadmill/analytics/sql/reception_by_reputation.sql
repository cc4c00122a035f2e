SELECT a.site,
    CASE WHEN reputation < 10 THEN '0-9' WHEN reputation < 100 THEN '10-99' WHEN reputation < 1000 THEN '100-999'
        WHEN reputation >= 1000 THEN '1000+' ELSE 'unknown' END AS reputation_band,
    count(*) AS answer_count, avg(up) AS mean_upvotes, avg(down) AS mean_downvotes,
    avg(accepted::INTEGER) AS accepted_share
FROM received a LEFT JOIN account u ON u.site = a.site AND u.user_id = a.owner_user_id
WHERE post_type_id = '2' GROUP BY ALL
