-- The cards of each page with their fields and link.
-- uses: page_tokens, page_elements
WITH candidates AS (
    SELECT *, list_position([
        tag = 'div' AND 'prd-card' IN classes, tag = 'li' AND 'listing' IN classes,
        tag = 'div' AND 'product-item' IN classes, tag = 'div' AND class_text LIKE '%prod%',
        tag = 'div' AND class_text LIKE '%listing%'
    ], true) AS selector_no
    FROM page_elements
    QUALIFY selector_no = min(selector_no) OVER (PARTITION BY fetch_id)
), cards AS (
    SELECT fetch_id, opens_at, ends_at, selector_no,
           (row_number() OVER (PARTITION BY fetch_id ORDER BY opens_at))::INT AS card_no
    FROM candidates
), parts AS (
    SELECT *, unnest([
        if(tag IN ('h2', 'h3') OR 'product-title' IN classes OR tag = 'a' AND (has_title OR 'prd-name' IN classes),
           'title', NULL),
        if(classes && ['price', 'prd-price'] OR tag = 'span' AND class_text LIKE '%price%', 'price_raw', NULL),
        if(classes && ['comp-name', 'supplier', 'company-name'], 'supplier', NULL),
        if(classes && ['location', 'loc'] OR tag = 'span' AND class_text LIKE '%loc%', 'location', NULL),
        if(tag = 'a' AND href IS NOT NULL, 'anchor', NULL)
    ]) AS field
    FROM page_elements
), first_parts AS (
    SELECT card_no, p.*
    FROM cards c JOIN parts p ON p.fetch_id = c.fetch_id AND p.opens_at > c.opens_at AND p.opens_at < c.ends_at
    WHERE field IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.fetch_id, card_no, field ORDER BY p.opens_at) = 1
), texts AS (
    SELECT p.fetch_id, card_no, field, p.tag, href,
           trim(regexp_replace(string_agg(content, '' ORDER BY token_no), '[\pZ\t-\r\x85]+', ' ', 'g')) AS shown
    FROM first_parts p
    LEFT JOIN page_tokens t ON t.fetch_id = p.fetch_id AND t.tag = '' AND token_no BETWEEN opens_at AND ends_at
    GROUP BY ALL
)
SELECT fetch_id, card_no, selector_no,
       coalesce(max(shown) FILTER (field = 'title'), '') AS title,
       coalesce(max(shown) FILTER (field = 'price_raw'), '') AS price_raw,
       coalesce(max(shown) FILTER (field = 'supplier'), '') AS supplier,
       coalesce(max(shown) FILTER (field = 'location'), '') AS location,
       coalesce(max(coalesce(href, '')) FILTER (field = 'title' AND tag = 'a'),
                max(href) FILTER (field = 'anchor'), '') AS link
FROM cards LEFT JOIN texts USING (fetch_id, card_no)
GROUP BY ALL
