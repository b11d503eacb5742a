-- The listings of the first successful fetch of each frontier page.
-- uses: cards_to_listings, crawl_frontier, successful_fetches
SELECT * FROM cards_to_listings
WHERE fetch_id IN (SELECT min(fetch_id) FROM successful_fetches SEMI JOIN crawl_frontier USING (url) GROUP BY url)
