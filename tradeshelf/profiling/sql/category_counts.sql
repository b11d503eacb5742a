-- Listings per category.
-- uses: clean_batch
SELECT category_label, count(*) AS listings FROM clean_batch WHERE category_label IS NOT NULL GROUP BY ALL
