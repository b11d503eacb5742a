-- Every record's related words.
-- uses: title_phrases, keywords_from_json
SELECT seq, phrase, coalesce(words, '') AS related_keywords
FROM title_phrases
LEFT JOIN (
    SELECT phrase, string_agg(word, ', ' ORDER BY word_no) AS words FROM keywords_from_json GROUP BY phrase
) USING (phrase)
