-- The listing count and mean price of every row of the three views.
-- uses: category_summary, region_summary, supplier_ranking
SELECT 'v_category_summary' AS view_name, category_label AS item, total_listings AS listings, avg_price_inr AS avg_price
FROM category_summary
UNION ALL SELECT 'v_region_summary', region, total_listings, avg_price_inr FROM region_summary
UNION ALL SELECT 'v_top_suppliers', name, listing_count, avg_price FROM supplier_ranking
