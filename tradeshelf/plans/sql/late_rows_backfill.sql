-- The final products with their suppliers, which no split into deliveries may change.
-- uses: load_runs_products, load_runs_suppliers
SELECT p.*, s.rating AS supplier_rating, s.first_seen AS supplier_first_seen, s.last_seen AS supplier_last_seen
FROM load_runs_products p LEFT JOIN load_runs_suppliers s USING (supplier_id)
