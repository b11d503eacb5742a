-- The points of the price against rating chart.
-- uses: clean_batch
SELECT id, category_label, log10(price + 1) AS log_price, rating
FROM clean_batch WHERE category_label IS NOT NULL AND price IS NOT NULL AND rating IS NOT NULL
