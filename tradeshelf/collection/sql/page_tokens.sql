-- The tags and text pieces of each page in order. It decodes numeric entities and the common named ones.
-- uses: successful_fetches
WITH split AS (
    SELECT fetch_id, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>|<![^>]*>', '', 'g'),
        '</?[a-zA-Z](?:[^>"'']|"[^"]*"|''[^'']*'')*>|[^<]+'
    ) AS tokens
    FROM successful_fetches
), numbered AS (
    SELECT fetch_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no FROM split
)
SELECT fetch_id, token_no, lower(regexp_extract(token, '^</?(\w+)', 1)) AS tag, token LIKE '</%' AS closes,
       array_to_string([
           CASE WHEN regexp_full_match(piece, '&#([0-9]+|x[0-9a-fA-F]+);') THEN chr(('0' || piece[3:-2])::INT)
                ELSE coalesce(MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&nbsp;': chr(160),
                                   '&eacute;': 'é'}[piece], piece) END
           FOR piece IN regexp_extract_all(token, '&#?\w+;|[^&]+|&')
       ], '') AS content
FROM numbered
