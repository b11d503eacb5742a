-- The same figures once the feed is loaded.
-- uses: listings_by_view
-- given: stored_products = upsert_products, stored_suppliers = upsert_suppliers
SELECT * FROM listings_by_view
