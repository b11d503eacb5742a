-- The products after every run is loaded in turn.
-- uses: clean_runs, product_candidates
WITH loads AS (
    SELECT *, NULL AS run_id FROM stored_products
    UNION ALL BY NAME
    SELECT p.* EXCLUDE (seq), loaded_at AS ingested_at, run_id
    FROM product_candidates p JOIN clean_runs USING (seq, id) LEFT JOIN scrape_runs USING (run_id)
)
SELECT * EXCLUDE (run_id) REPLACE (
    last_value(price IGNORE NULLS) OVER history AS price,
    last_value(price_usd IGNORE NULLS) OVER history AS price_usd,
    last_value(quality_score) OVER history AS quality_score,
    last_value(ingested_at) OVER history AS ingested_at
)
FROM loads
WINDOW history AS (
    PARTITION BY id ORDER BY run_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1
