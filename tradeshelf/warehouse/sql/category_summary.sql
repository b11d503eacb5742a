-- Counts, price levels and completeness per category.
-- uses: summarised_products
SELECT category_label, count(*) AS total_listings, count(price) AS priced_listings,
       round(round(avg(price) * 100, 5)) / 100 AS avg_price_inr,
       round(round(median(price) * 100, 5)) / 100 AS median_price_inr,
       round(round(min(price) * 100, 5)) / 100 AS min_price_inr,
       round(round(max(price) * 100, 5)) / 100 AS max_price_inr,
       round(round(avg(quality_score) * 10, 5)) / 10 AS avg_quality_score
FROM summarised_products GROUP BY category_label
