-- The objects of a new warehouse after the stored tables are imported.
-- uses: category_summary, region_summary, supplier_ranking
SELECT 'products' AS object_name, 'table' AS object_type, 31 AS column_count, count(*) AS row_count
FROM stored_products
UNION ALL SELECT 'suppliers', 'table', 12, count(*) FROM stored_suppliers
UNION ALL SELECT 'ingestion_runs', 'table', 7, 0
UNION ALL SELECT 'schema_migrations', 'table', 3, 1
UNION ALL SELECT 'v_category_summary', 'view', 8, count(*) FROM category_summary
UNION ALL SELECT 'v_region_summary', 'view', 5, count(*) FROM region_summary
UNION ALL SELECT 'v_top_suppliers', 'view', 8, count(*) FROM supplier_ranking
