-- The elements of each well-nested page, as spans of its tokens. Those still open end with the page.
-- uses: page_tokens
WITH tags AS (
    SELECT *, tag IN ('br', 'hr', 'img', 'input', 'link', 'meta') AS is_void,
           sum(CASE WHEN closes THEN -1 WHEN is_void THEN 0 ELSE 1 END)
               OVER (PARTITION BY fetch_id ORDER BY token_no) + closes::INT AS depth
    FROM page_tokens WHERE tag <> ''
)
SELECT fetch_id, tag, token_no AS opens_at,
       if(is_void, token_no,
          lead(token_no, 1, 2147483647) OVER (PARTITION BY fetch_id, is_void, depth ORDER BY token_no)) AS ends_at,
       trim(regexp_extract(content, '(?i)\sclass=("[^"]*"|''[^'']*''|[^\s>]+)', 1), '"''') AS class_text,
       string_split(class_text, ' ') AS classes,
       trim(nullif(regexp_extract(content, '(?i)\shref=("[^"]*"|''[^'']*''|[^\s>]+)', 1), ''), '"''') AS href,
       regexp_matches(content, '(?i)\stitle=') AS has_title
FROM tags QUALIFY NOT closes
