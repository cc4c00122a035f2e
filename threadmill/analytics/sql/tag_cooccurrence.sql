WITH tagged AS (
    SELECT site, post_id, tag, count(*) OVER (PARTITION BY site, tag) AS uses,
        count(DISTINCT post_id) OVER (PARTITION BY site) AS questions
    FROM question_tag
)
SELECT site, a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_count, count(*) * a.questions / (a.uses * b.uses) AS lift
FROM tagged a JOIN tagged b USING (site, post_id) WHERE a.tag < b.tag
GROUP BY site, a.tag, b.tag, a.questions, a.uses, b.uses
