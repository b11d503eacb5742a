-- The headline figures of a whole run, and the sizes of the tables that it publishes.
-- uses: summary_kpis, upsert_products, upsert_suppliers
SELECT * REPLACE (true AS api_enriched),
       (SELECT count(*) FROM upsert_products) AS products_total,
       (SELECT count(*) FROM upsert_suppliers) AS suppliers_total
FROM summary_kpis
