WITH present AS (
    SELECT site, list(file_name) AS names
    FROM (SELECT site, file_name FROM dump_lines UNION SELECT site, file_name FROM dump_files) GROUP BY site
),
known AS (
    SELECT platform_name AS site FROM site_manifest WHERE platform_name <> ''
    UNION SELECT site FROM dump_archives UNION SELECT site FROM present
),
checked AS (
    SELECT site,
        (SELECT count(*) FROM site_manifest WHERE platform_name = known.site) AS manifest_entries,
        site IN (SELECT site FROM dump_archives) AS has_archive,
        coalesce(array_to_string([
            name FOR name IN ['Posts.xml', 'Users.xml', 'Votes.xml', 'Comments.xml', 'Badges.xml']
            IF NOT list_contains(coalesce(names, []), name)
        ], ','), '') AS missing_files
    FROM known LEFT JOIN present USING (site)
)
SELECT *, manifest_entries > 0 AND missing_files = '' AS ready FROM checked
