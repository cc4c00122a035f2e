SELECT site, 'newer' AS origin, count(SourceId) AS feature_rows, coalesce(sum(Upvotes), 0)::BIGINT AS upvotes
FROM complete_site LEFT JOIN newer_feature ON SourceId = site GROUP BY site
UNION ALL
SELECT SourceId, 'loaded', count(*), coalesce(sum(Upvotes), 0)::BIGINT
FROM loaded_feature WHERE SourceId NOT IN (SELECT site FROM complete_site) GROUP BY SourceId
