-- The suppliers after every run is loaded in turn.
-- uses: clean_runs
WITH loads AS (
    SELECT *, NULL AS run_id FROM stored_suppliers
    UNION ALL BY NAME
    SELECT left(md5(supplier), 14) AS supplier_id, supplier AS name, city, state, region, rating,
           response_rate_pct, years_in_business, supplier_maturity, certification,
           loaded_at::DATE AS first_seen, loaded_at::DATE AS last_seen, run_id
    FROM clean_runs LEFT JOIN scrape_runs USING (run_id)
    WHERE title IS NOT NULL AND supplier IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, supplier ORDER BY seq) = 1
)
SELECT * EXCLUDE (run_id) REPLACE (
    last_value(rating IGNORE NULLS) OVER history AS rating,
    last_value(response_rate_pct IGNORE NULLS) OVER history AS response_rate_pct,
    last_value(last_seen) OVER history AS last_seen
)
FROM loads
WINDOW history AS (
    PARTITION BY supplier_id ORDER BY run_id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY row_number() OVER history = 1
