-- Each collected page, when a first session sees only the fetches made before April 2026.
-- uses: cards_to_listings, crawl_frontier, successful_fetches
WITH collected AS (
    SELECT url, if(fetched_at < TIMESTAMP '2026-04-01', 1, 2) AS session_no, fetch_id
    FROM successful_fetches SEMI JOIN crawl_frontier USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY session_no, fetch_id) = 1
)
SELECT c.*, count(card_no) AS listings FROM collected c LEFT JOIN cards_to_listings USING (fetch_id) GROUP BY ALL
