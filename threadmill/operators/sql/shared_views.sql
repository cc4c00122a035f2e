-- Named subqueries that the statements of all queries may use.
WITH
-- Loaded rows with their valid times and numbers.
post AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') END AS created,
        CASE WHEN regexp_full_match(view_count, '[0-9]{1,9}') THEN view_count::BIGINT END AS views,
        list_distinct(regexp_extract_all(tags, '[^<>|]+')) AS tag_list
    FROM qa_posts
),
question AS (SELECT * FROM post WHERE post_type_id = '1'),
answer AS (SELECT * FROM post WHERE post_type_id = '2'),
question_tag AS (SELECT *, unnest(tag_list) AS tag FROM question),
vote AS (
    SELECT *,
        CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') END AS created
    FROM qa_votes
),
remark AS (
    SELECT *,
        CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') END AS created
    FROM qa_comments
),
badge AS (
    SELECT *,
        CASE WHEN regexp_full_match(award_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(award_date, '%Y-%m-%dT%H:%M:%S.%g') END AS awarded
    FROM qa_badges
),
account AS (
    SELECT site, user_id,
        max(CASE WHEN regexp_full_match(reputation, '[0-9]{1,9}') THEN reputation::BIGINT END) AS reputation,
        min(CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(creation_date, '%Y-%m-%dT%H:%M:%S.%g') END) AS joined,
        max(CASE WHEN regexp_full_match(last_access_date, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}')
            THEN try_strptime(last_access_date, '%Y-%m-%dT%H:%M:%S.%g') END) AS last_seen
    FROM qa_users WHERE user_id IS NOT NULL GROUP BY ALL
),

-- Counts and features of the loaded tables.
votes_of AS (
    SELECT site, post_id,
        count(*) FILTER (vote_type_id = '1') AS acceptance,
        count(*) FILTER (vote_type_id = '2') AS upvotes,
        count(*) FILTER (vote_type_id = '3') AS downvotes
    FROM qa_votes WHERE post_id IS NOT NULL GROUP BY ALL
),
comments_of AS (
    SELECT site, post_id, count(*) AS comment_count FROM qa_comments WHERE post_id IS NOT NULL GROUP BY ALL
),
badges_of AS (
    SELECT site, user_id, count(badge_id) AS badge_count FROM qa_badges WHERE user_id IS NOT NULL GROUP BY ALL
),
received AS (
    SELECT post.*, coalesce(acceptance, 0) > 0 AS accepted, coalesce(upvotes, 0) AS up, coalesce(downvotes, 0) AS down,
        coalesce(comment_count, 0) AS comments
    FROM post LEFT JOIN votes_of USING (site, post_id) LEFT JOIN comments_of USING (site, post_id)
),
loaded_feature AS (
    SELECT p.post_id AS PostId, p.post_type_id AS PostTypeId, p.creation_date AS CreationDate,
        p.owner_user_id AS UserId, p.tags AS Tags, c.comment_count AS Comments, p.parent_id AS ParentId,
        v.acceptance AS Acceptance, v.upvotes AS Upvotes, v.downvotes AS Downvotes, u.creation_date AS UserDate,
        u.last_access_date AS LastAccess, u.reputation AS Reputation, b.badge_count AS Badges,
        p.view_count AS ViewCount, p.site AS SourceId
    FROM qa_posts p
    LEFT JOIN qa_users u ON u.site = p.site AND u.user_id = p.owner_user_id
    LEFT JOIN votes_of v ON v.site = p.site AND v.post_id = p.post_id
    LEFT JOIN comments_of c ON c.site = p.site AND c.post_id = p.post_id
    LEFT JOIN badges_of b ON b.site = p.site AND b.user_id = p.owner_user_id
),

-- XML lines. Patterns cannot follow nesting, so this covers elements that hold at most text.
line_part AS (
    SELECT *,
        regexp_extract(line_text, '^\x{FEFF}?\s*<([A-Za-z_][\w.:-]*)', 1) AS element,
        regexp_extract_all(line_text, '\s([\w.:-]+)\s*=\s*("[^"]*"|''[^'']*'')', 1) AS names,
        regexp_extract_all(line_text, '\s([\w.:-]+)\s*=\s*("[^"]*"|''[^'']*'')', 2) AS quoted,
        [try_cast('0' || code AS BIGINT) FOR code IN regexp_extract_all(line_text, '&#(\w+);', 1)] AS codes
    FROM dump_lines
),
line AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(line_text, '\x{FEFF}?\s*<[A-Za-z_][\w.:-]*'
                    || '(\s+[A-Za-z_][\w.:-]*\s*=\s*("[^"<]*"|''[^''<]*''))*\s*(/>|>[^<]*</[\w.:-]+\s*>)\s*')
                AND regexp_extract(line_text, '</([\w.:-]+)', 1) IN ('', element)
                AND (element = 'row' OR len(names) > 0)
                AND len(names) = len(list_distinct(names))
                AND NOT regexp_matches(
                    regexp_replace(line_text, '&(lt|gt|amp|quot|apos|#[0-9]+|#x[0-9A-Fa-f]+);', '', 'g'),
                    '[&\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]')
                AND len(codes) = len([c FOR c IN codes IF c IN (9, 10, 13) OR c BETWEEN 32 AND 55295
                    OR c BETWEEN 57344 AND 65533 OR c BETWEEN 65536 AND 1114111])
                THEN 'record'
            WHEN regexp_full_match(line_text,
                    '\x{FEFF}?\s*(<\?xml\s[^<>?]*\?>|<[A-Za-z_][\w.:-]*\s*/?>|</[A-Za-z_][\w.:-]*\s*>)?\s*')
                AND NOT regexp_matches(line_text, '</?row[\s/>]')
                THEN 'envelope'
            ELSE 'malformed'
        END AS kind
    FROM line_part
),
record AS (
    SELECT site, file_name, line_id, map(names, [
        coalesce(array_to_string([
            CASE
                WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INTEGER)
                WHEN piece LIKE '&%'
                    THEN MAP {'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"', '&apos;': ''''}[piece]
                ELSE replace(piece, chr(9), ' ')
            END FOR piece IN regexp_extract_all(text[2:-2], '&[^;]*;|[^&]+')
        ], ''), '') FOR text IN quoted
    ]) AS a
    FROM line WHERE kind = 'record'
),
dump_file AS (SELECT unnest(['Posts.xml', 'Users.xml', 'Votes.xml', 'Comments.xml', 'Badges.xml']) AS file_name),
complete_site AS (
    SELECT site FROM dump_lines JOIN dump_file USING (file_name) GROUP BY site HAVING count(DISTINCT file_name) = 5
),
newer_post AS (
    SELECT site, a['Id'] AS post_id, line_id, a['PostTypeId'] AS post_type_id, a['ParentId'] AS parent_id,
        a['CreationDate'] AS creation_date, a['ViewCount'] AS view_count, a['OwnerUserId'] AS owner_user_id,
        a['Tags'] AS tags, a['Title'] AS title
    FROM record WHERE file_name = 'Posts.xml'
),
latest_post AS (
    SELECT * FROM newer_post WHERE post_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY site, post_id)
),
newer_feature AS (
    SELECT p.post_id AS PostId, p.post_type_id AS PostTypeId, p.creation_date AS CreationDate,
        p.owner_user_id AS UserId, p.tags AS Tags, c.Comments, p.parent_id AS ParentId, v.Acceptance, v.Upvotes,
        v.Downvotes, u.a['CreationDate'] AS UserDate, u.a['LastAccessDate'] AS LastAccess,
        u.a['Reputation'] AS Reputation, b.Badges, p.view_count AS ViewCount, p.site AS SourceId,
        row_number() OVER (PARTITION BY p.site ORDER BY p.line_id, u.line_id) AS row_no
    FROM newer_post p
    LEFT JOIN (SELECT * FROM record WHERE file_name = 'Users.xml') u
        ON u.site = p.site AND u.a['Id'] = p.owner_user_id
    LEFT JOIN (
        SELECT site, a['PostId'] AS id, count(*) FILTER (a['VoteTypeId'] = '1') AS Acceptance,
            count(*) FILTER (a['VoteTypeId'] = '2') AS Upvotes, count(*) FILTER (a['VoteTypeId'] = '3') AS Downvotes
        FROM record WHERE file_name = 'Votes.xml' GROUP BY ALL
    ) v ON v.site = p.site AND v.id = p.post_id
    LEFT JOIN (
        SELECT site, a['PostId'] AS id, count(*) AS Comments FROM record WHERE file_name = 'Comments.xml' GROUP BY ALL
    ) c ON c.site = p.site AND c.id = p.post_id
    LEFT JOIN (
        SELECT site, a['UserId'] AS id, count(a['Id']) AS Badges FROM record WHERE file_name = 'Badges.xml' GROUP BY ALL
    ) b ON b.site = p.site AND b.id = p.owner_user_id
    WHERE p.site IN (SELECT site FROM complete_site)
),
newer_csv AS (SELECT if(COLUMNS(*)::TEXT = '', NULL, COLUMNS(*)) FROM newer_feature),

-- Anchors of listing pages. Of the named entities, only those of XML are known here.
anchor_tag AS (
    SELECT page_id, url, fetched_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place
    FROM (
        SELECT *, regexp_extract_all(html,
            '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<[a-z]("[^"]*"|''[^'']*''|[^>"''])*>') AS tags
        FROM listing_pages
    )
),
anchor_part AS (
    SELECT *,
        regexp_extract(tag, '(?i)\s(href)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', ['name', 'a', 'b', 'c']) AS h,
        regexp_extract(tag, '(?i)\s(class)\s*=\s*(?:"([^"]*)"|''([^'']*)''|([^\s>]*))', ['name', 'a', 'b', 'c']) AS c
    FROM anchor_tag WHERE regexp_matches(tag, '(?i)^<a\s')
),
anchor AS (
    SELECT page_id, url, fetched_at, row_number() OVER (PARTITION BY page_id ORDER BY place) AS link_no,
        coalesce(array_to_string([
            CASE
                WHEN piece LIKE '&#%' THEN chr(('0' || piece[3:-2])::INTEGER)
                ELSE coalesce(MAP {'&lt;': '<', '&gt;': '>', '&amp;': '&', '&quot;': '"', '&apos;': ''''}[piece], piece)
            END FOR piece IN regexp_extract_all(concat(h.a, h.b, h.c), '&#?\w+;|&|[^&]+')
        ], ''), '') AS href,
        CASE WHEN c.name <> '' THEN trim(regexp_replace(concat(c.a, c.b, c.c), '\s+', ' ', 'g')) END AS css_class
    FROM anchor_part WHERE h.name <> ''
),
download AS (
    SELECT *, 'https://example.org' || href AS download_link,
        replace(string_split(download_link, '/')[-1], '.com.7z', '') AS platform_name
    FROM anchor WHERE css_class = 'stealth download-pill'
),

-- Manifest entries, and whether a batch that stops at the first name with "h" reaches them.
entry AS (
    SELECT *, row_number() OVER (ORDER BY entry_no) AS place,
        count(*) FILTER (platform_name LIKE 'h%') OVER (ORDER BY entry_no) = 0 AS reached
    FROM site_manifest
)
