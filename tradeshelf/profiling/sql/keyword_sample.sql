-- The first ten listings with related words.
-- uses: first_records, attach_related_keywords
SELECT seq, title, related_keywords FROM first_records JOIN attach_related_keywords USING (seq)
WHERE related_keywords <> '' ORDER BY seq LIMIT 10
