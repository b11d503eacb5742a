-- The checkpoint with the successfully fetched pages added.
-- uses: crawl_frontier, successful_fetches
SELECT url_id, false AS is_new FROM seen_pages
UNION
SELECT url_id, true FROM crawl_frontier SEMI JOIN successful_fetches USING (url)
