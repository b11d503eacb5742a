-- Listings by category and price bucket.
-- uses: clean_batch
SELECT category_label,
       count(*) FILTER (price < 1e3) AS under_1k,
       count(*) FILTER (price >= 1e3 AND price < 1e4) AS from_1k,
       count(*) FILTER (price >= 1e4 AND price < 1e5) AS from_10k,
       count(*) FILTER (price >= 1e5 AND price < 1e6) AS from_1l,
       count(*) FILTER (price >= 1e6) AS from_10l
FROM clean_batch WHERE category_label IS NOT NULL AND price IS NOT NULL GROUP BY category_label
