-- The related words of each phrase.
-- uses: latest_word_answers
WITH items AS (
    SELECT phrase, response_id, unnest(answer -> '$[*]') AS item, generate_subscripts(answer -> '$[*]', 1) AS item_no
    FROM latest_word_answers
)
SELECT phrase, (row_number() OVER (PARTITION BY phrase ORDER BY item_no))::INT AS word_no,
       item ->> '$.word' AS word, response_id
FROM items WHERE json_type(item, '$.word') = 'VARCHAR'
