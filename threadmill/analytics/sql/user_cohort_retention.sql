WITH member AS (
    SELECT site, user_id, date_trunc('month', joined)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY site, date_trunc('month', joined)) AS cohort_size
    FROM account WHERE joined IS NOT NULL
),
activity AS (SELECT site, user_id, created FROM remark UNION ALL SELECT site, owner_user_id, created FROM post)
SELECT site, cohort_month, date_diff('month', cohort_month, created)::INTEGER AS months_since,
    count(DISTINCT user_id) AS active_users, cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM member JOIN activity USING (site, user_id) WHERE created >= cohort_month GROUP BY 1, 2, 3, 5
