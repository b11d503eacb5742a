-- What breaks a constraint, given stored tables whose keys are sound.
-- uses: first_records, listing_dates
SELECT 'batch' AS table_name, 'null_title' AS rule, id, NULL::VARCHAR AS bad_value
FROM first_records WHERE title IS NULL
UNION ALL
SELECT 'batch', 'null_supplier', id, NULL FROM first_records WHERE supplier IS NULL
UNION ALL
SELECT 'batch', 'bad_listed_date', id, listed_date
FROM first_records ANTI JOIN listing_dates USING (listed_date) WHERE listed_date IS NOT NULL
UNION ALL
SELECT 'stored_products', 'unknown_supplier', id, supplier_id
FROM stored_products ANTI JOIN stored_suppliers USING (supplier_id) WHERE supplier_id IS NOT NULL
