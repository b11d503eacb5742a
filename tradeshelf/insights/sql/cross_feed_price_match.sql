-- The latest feed price and page price of listings priced in both.
-- uses: rekey_listings, clean_prices, cards_to_listings
WITH feed_side AS (
    SELECT DISTINCT ON (page_key) page_key, seq, price AS feed_price
    FROM rekey_listings JOIN clean_prices USING (seq) WHERE price IS NOT NULL ORDER BY seq DESC
), page_side AS (
    SELECT DISTINCT ON (id) id AS page_key, fetch_id, price AS page_price
    FROM cards_to_listings WHERE price BETWEEN 1 AND 50000000 ORDER BY fetch_id DESC, card_no DESC
)
SELECT page_key, seq, fetch_id, feed_price, page_price, page_price / feed_price AS price_ratio
FROM feed_side JOIN page_side USING (page_key)
