-- The products after every delivered file is loaded in turn.
-- uses: product_candidates
-- given: raw_listings = landed_files_as_feed
WITH loads AS (
    SELECT *, 0 AS seq FROM stored_products
    UNION ALL BY NAME
    SELECT p.* REPLACE (file_score AS quality_score), loaded_at AS ingested_at
    FROM product_candidates p JOIN raw_listings USING (seq, id) LEFT JOIN scrape_runs USING (run_id)
)
SELECT * EXCLUDE (seq) REPLACE (
    last_value(price IGNORE NULLS) OVER history AS price,
    last_value(price_usd IGNORE NULLS) OVER history AS price_usd,
    last_value(quality_score) OVER history AS quality_score,
    last_value(ingested_at) OVER history AS ingested_at
)
FROM loads
WINDOW history AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER history = 1
