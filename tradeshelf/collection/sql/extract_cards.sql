-- The cards of every successful fetch.
-- uses: page_cards
SELECT * EXCLUDE (link) FROM page_cards
