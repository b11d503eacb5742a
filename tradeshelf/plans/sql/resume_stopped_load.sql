-- The final products with their suppliers, which no stop or restart may change.
-- uses: load_runs_products, load_runs_suppliers
SELECT id, supplier_id, price, price_usd, quality_score, ingested_at,
       s.rating AS supplier_rating, s.last_seen AS supplier_last_seen
FROM load_runs_products LEFT JOIN load_runs_suppliers s USING (supplier_id)
