WITH lifetime AS (
    SELECT site, ((last_seen::DATE - joined::DATE) // 30)::INTEGER AS period_no,
        max(last_seen::DATE) OVER (PARTITION BY site) - last_seen::DATE > 90 AS gone
    FROM account WHERE last_seen::DATE >= joined::DATE
),
period AS (
    SELECT site, period_no,
        (SELECT count(*) FROM lifetime o WHERE o.site = l.site AND o.period_no >= l.period_no) AS at_risk,
        count(*) FILTER (gone) AS left_count
    FROM lifetime l GROUP BY site, period_no
)
SELECT *, product(1 - left_count / at_risk) OVER (PARTITION BY site ORDER BY period_no) AS survival FROM period
