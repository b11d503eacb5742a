-- Dollar price levels per category, ranked.
-- uses: clean_batch, convert_currency
SELECT category_label, round_even(avg(price_usd) * 1e4, 0) / 1e4 AS mean_usd,
       round_even(median(price_usd) * 1e4, 0) / 1e4 AS median_usd,
       (row_number() OVER (ORDER BY median_usd NULLS LAST, category_label))::INT AS place
FROM clean_batch JOIN convert_currency USING (seq)
WHERE category_label IS NOT NULL GROUP BY category_label
