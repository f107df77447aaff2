-- Of the entities only &amp; is decoded, and at most three levels of '..' are folded.
WITH tokenized AS (
    SELECT page_id, url, fetched_at, regexp_extract_all(html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script>|$)|</?[a-z](?:"[^"]*"|''[^'']*''|[^>"''])*>') AS tags
    FROM listing_pages WHERE http_status < 400
), tags AS (
    SELECT page_id, url, fetched_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM tokenized
), containers AS (
    SELECT page_id, min(place) AS opened_at FROM tags
    WHERE regexp_matches(tag, '(?i)^<div\s') AND 'rich_text__summary' IN regexp_split_to_array(
        regexp_extract(tag, '(?i)\sclass\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '[\s"'']+')
    GROUP BY page_id
), nested AS (
    SELECT *, sum(regexp_matches(tag, '(?i)^<div[\s>]')::INT - regexp_matches(tag, '(?i)^</div[\s>]')::INT)
        OVER (PARTITION BY page_id ORDER BY place) AS depth
    FROM tags JOIN containers USING (page_id) WHERE place >= opened_at
), inside AS (
    SELECT *, replace(trim(regexp_extract(tag, '(?is)^<a(?:\s.*?)?\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1), '"'''),
        '&amp;', '&') AS href
    FROM nested QUALIFY min(depth) OVER (PARTITION BY page_id ORDER BY place) > 0
)
SELECT page_id, url, fetched_at, row_number() OVER (PARTITION BY page_id ORDER BY place) AS pos, href,
    regexp_replace(regexp_replace(regexp_replace(replace(
        CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
            WHEN href LIKE '//%' THEN regexp_extract(url, '^[^:]+:') || href
            WHEN href LIKE '/%' THEN regexp_extract(url, '^[^:]+://[^/]*') || href
            ELSE regexp_extract(url, '^[^?#]*/') || href END,
        '/./', '/'), '/[^/]+/\.\./', '/'), '/[^/]+/\.\./', '/'), '/[^/]+/\.\./', '/') AS abs_url,
    string_split(href, '/')[-1] AS file_name
FROM inside WHERE href LIKE '%.pdf'
