-- The title phrases without a usable answer.
-- uses: first_records, title_phrases, latest_word_answers
SELECT phrase, count(*) AS listings,
       (SELECT count(DISTINCT response_id) FROM keyword_responses k WHERE k.phrase = t.phrase) AS failed_responses
FROM first_records JOIN title_phrases t USING (seq) ANTI JOIN latest_word_answers USING (phrase)
WHERE phrase IS NOT NULL
GROUP BY t.phrase
