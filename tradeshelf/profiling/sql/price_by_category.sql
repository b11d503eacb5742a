-- Price levels per category.
-- uses: clean_batch
SELECT category_label, n, round_even(COLUMNS(* EXCLUDE (category_label, n)) * 100, 0) / 100
FROM (
    SELECT category_label, count(price) AS n, avg(price) AS mean, median(price) AS median, min(price) AS min,
           max(price) AS max
    FROM clean_batch WHERE category_label IS NOT NULL GROUP BY category_label
)
