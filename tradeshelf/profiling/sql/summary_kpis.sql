-- The headline figures of the unenriched batch.
-- uses: clean_batch
SELECT count(*) AS n_records, count(DISTINCT category_label) AS n_categories,
       count(DISTINCT supplier) AS n_suppliers,
       round_even(count(price) * 100e0 / nullif(count(*), 0) * 10, 0) / 10 AS price_coverage_pct,
       round_even(avg(quality_score) * 10, 0) / 10 AS avg_quality_score, false AS api_enriched
FROM clean_batch
