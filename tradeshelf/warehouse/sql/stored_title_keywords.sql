-- The related words of each stored product's title.
-- uses: attach_related_keywords
-- given: raw_listings = stored_titles
SELECT seq AS id, related_keywords FROM attach_related_keywords
