-- Priced products and their mean dollar price per category and region.
-- uses: summarised_products
SELECT category_label, region, count(*) AS listings,
       round(round(avg(price_usd) * 100, 5)) / 100 AS avg_usd
FROM summarised_products WHERE price IS NOT NULL GROUP BY category_label, region
