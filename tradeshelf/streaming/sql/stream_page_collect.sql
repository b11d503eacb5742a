-- The listings of the first successful fetch of each unseen address.
-- uses: cards_to_listings, successful_fetches
SELECT * FROM cards_to_listings
WHERE fetch_id IN (
    SELECT min(fetch_id) FROM successful_fetches ANTI JOIN seen_pages ON url_id = left(md5(url), 14) GROUP BY url
)
