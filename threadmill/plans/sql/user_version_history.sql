WITH sighting AS (
    SELECT site, user_id, reputation, creation_date, last_access_date, DATE '2024-03-31' AS seen FROM qa_users
    UNION ALL
    SELECT site, a['Id'], a['Reputation'], a['CreationDate'], a['LastAccessDate'], DATE '2024-06-30'
    FROM record WHERE file_name = 'Users.xml'
)
SELECT site, user_id, reputation, creation_date, last_access_date, min(seen) AS valid_from,
    CASE WHEN max(seen) < DATE '2024-06-30' AND site IN (SELECT site FROM dump_lines WHERE file_name = 'Users.xml')
        THEN DATE '2024-06-30' END AS valid_to
FROM sighting WHERE user_id IS NOT NULL GROUP BY 1, 2, 3, 4, 5
