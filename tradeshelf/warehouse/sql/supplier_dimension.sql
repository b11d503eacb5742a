-- Each supplier name, described by its first loadable listing.
-- uses: clean_batch
SELECT left(md5(supplier), 14) AS supplier_id, supplier AS name, city, state, region, rating, response_rate_pct,
       years_in_business, supplier_maturity, certification,
       DATE '2026-08-01' AS first_seen, DATE '2026-08-01' AS last_seen
FROM clean_batch
WHERE title IS NOT NULL AND supplier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY supplier ORDER BY seq) = 1
