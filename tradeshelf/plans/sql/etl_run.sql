-- What each sink holds after a load.
-- uses: land_raw_batches, clean_batch, upsert_products, upsert_suppliers
WITH written AS (
    SELECT 'raw_json' AS sink, id, price FROM land_raw_batches
    UNION ALL SELECT unnest(['csv', 'lake']), id, price FROM clean_batch
    UNION ALL SELECT 'rejected', id, price FROM clean_batch WHERE title IS NULL OR supplier IS NULL
    UNION ALL SELECT 'products', id, if(isnan(price), NULL, price) FROM upsert_products
    UNION ALL SELECT 'suppliers', supplier_id, NULL FROM upsert_suppliers
)
SELECT sink, count(id) AS row_count, count(DISTINCT id) AS distinct_keys, count(price) AS priced_rows,
       coalesce(sum(price), 0) AS price_total
FROM (SELECT unnest(['raw_json', 'csv', 'lake', 'rejected', 'products', 'suppliers']) AS sink)
LEFT JOIN written USING (sink)
GROUP BY sink
