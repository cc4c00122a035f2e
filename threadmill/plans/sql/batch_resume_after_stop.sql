SELECT site, run_no, count(*) AS feature_rows, coalesce(sum(Upvotes), 0)::BIGINT AS upvotes
FROM (SELECT platform_name AS site, if(bool_or(reached), 1, 2) AS run_no FROM entry GROUP BY ALL)
JOIN loaded_feature ON SourceId = site
GROUP BY ALL
