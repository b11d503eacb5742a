-- What the three views show before and after the feed is loaded.
-- uses: listings_by_view, listings_by_view_after_load
SELECT 'before' AS stage, * FROM listings_by_view UNION ALL SELECT 'after', * FROM listings_by_view_after_load
