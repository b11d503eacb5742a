-- Listings per band of years in business.
-- uses: clean_batch
SELECT coalesce(supplier_maturity, 'Unknown') AS supplier_maturity, count(*) AS listings
FROM clean_batch GROUP BY ALL
