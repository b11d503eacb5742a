-- Suppliers, listings, prices and completeness per region.
-- uses: summarised_products
SELECT region, count(DISTINCT supplier_id) AS unique_suppliers, count(*) AS total_listings,
       round(round(avg(price) * 100, 5)) / 100 AS avg_price_inr,
       round(round(avg(quality_score) * 10, 5)) / 10 AS avg_quality
FROM summarised_products GROUP BY region
