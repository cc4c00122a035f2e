WITH award AS (
    SELECT site, user_id, badge_name, min(awarded) AS awarded FROM badge
    WHERE badge_id IS NOT NULL AND user_id IS NOT NULL AND badge_name IS NOT NULL AND awarded IS NOT NULL GROUP BY ALL
),
holder AS (
    SELECT a.site, user_id, badge_name,
        count(*) FILTER (created >= awarded - INTERVAL 30 DAY AND created < awarded) AS earlier,
        count(*) FILTER (created >= awarded AND created < awarded + INTERVAL 30 DAY) AS later
    FROM award a LEFT JOIN post p ON p.site = a.site AND p.owner_user_id = a.user_id GROUP BY ALL
)
SELECT site, badge_name, count(*) AS holder_count, sum(earlier)::BIGINT AS posts_before,
    sum(later)::BIGINT AS posts_after, count(*) FILTER (later > earlier) AS more_active
FROM holder GROUP BY ALL
