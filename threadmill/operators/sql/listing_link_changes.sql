WITH listing AS (
    SELECT url, page_id, list(DISTINCT href) AS hrefs,
        lag(page_id) OVER fetches AS previous_page_id, lag(list(DISTINCT href)) OVER fetches AS previous_hrefs
    FROM download GROUP BY url, page_id, fetched_at
    WINDOW fetches AS (PARTITION BY url ORDER BY fetched_at, page_id)
)
SELECT url, page_id, previous_page_id, href, if(list_contains(hrefs, href), 'added', 'removed') AS change_type
FROM (SELECT *, unnest(hrefs || previous_hrefs) AS href FROM listing WHERE previous_page_id IS NOT NULL)
WHERE list_contains(hrefs, href) <> list_contains(previous_hrefs, href)
