-- The 30 most frequent title words.
-- uses: title_tokens
SELECT (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS place, token, count(*) AS occurrences
FROM title_tokens GROUP BY token QUALIFY place <= 30
