WITH event AS (
    SELECT site, post_id, MAP {'1': 'acceptance', '2': 'upvotes', '3': 'downvotes'}[vote_type_id] AS measure
    FROM qa_votes
    UNION ALL SELECT site, post_id, 'comment_count' FROM qa_comments
),
source AS (
    SELECT site, measure, count(*) AS source_total, count(*) FILTER (post.post_id IS NULL) AS lost
    FROM event LEFT JOIN post USING (site, post_id) WHERE measure IS NOT NULL GROUP BY 1, 2
),
exported AS (
    SELECT SourceId AS site, MAP {
        'acceptance': sum(Acceptance), 'upvotes': sum(Upvotes), 'downvotes': sum(Downvotes),
        'comment_count': sum(Comments)
    } AS totals
    FROM loaded_feature GROUP BY SourceId
)
SELECT site, measure, source_total, lost, exported_total - source_total + lost AS repeated, exported_total
FROM (SELECT *, coalesce(totals[measure], 0)::BIGINT AS exported_total FROM source LEFT JOIN exported USING (site))
