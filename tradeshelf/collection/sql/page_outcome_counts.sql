-- The planned pages by outcome.
-- uses: planned_pages, crawl_frontier, successful_fetches
SELECT (SELECT count(*) FROM crawl_frontier) AS attempted,
       (SELECT count(*) FROM crawl_frontier SEMI JOIN successful_fetches USING (url)) AS success,
       (SELECT count(*) FROM planned_pages SEMI JOIN seen_pages USING (url_id)) AS skipped,
       (SELECT count(*) FROM crawl_frontier ANTI JOIN successful_fetches USING (url)) AS failed
