SELECT site, window_start, tag, count(*) AS question_count
FROM (SELECT site, tag, created::DATE - unnest(range(28))::INTEGER AS window_start FROM question_tag)
WHERE isodow(window_start) = 1 GROUP BY ALL HAVING count(*) >= 2
