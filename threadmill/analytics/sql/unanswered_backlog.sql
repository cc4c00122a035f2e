WITH thread AS (
    SELECT q.site, date_trunc('month', q.created) AS asked_in,
        date_trunc('month', min(if(a.created < q.created, q.created, a.created))) AS answered_in
    FROM question q LEFT JOIN answer a ON a.site = q.site AND a.parent_id = q.post_id
    WHERE q.created IS NOT NULL GROUP BY q.site, q.post_id, q.created
),
calendar AS (
    SELECT site, unnest(generate_series(min(asked_in), max(greatest(asked_in, answered_in)), INTERVAL 1 MONTH)) AS m
    FROM thread GROUP BY site
)
SELECT site, m::DATE AS backlog_month, count(*) FILTER (asked_in = m) AS asked,
    count(*) FILTER (answered_in = m) AS answered,
    count(*) FILTER (asked_in <= m) - count(*) FILTER (answered_in <= m) AS backlog
FROM calendar JOIN thread USING (site) GROUP BY ALL
