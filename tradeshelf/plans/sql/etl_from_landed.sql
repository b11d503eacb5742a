-- The stored products merged with the feed as it reads back from the landing area.
-- uses: upsert_products
-- given: raw_listings = land_raw_batches
SELECT * FROM upsert_products
