-- The default question: each category's supply by the suppliers' home region.
-- uses: category_summary
SELECT p.category_label, s.region AS supplier_region, count(DISTINCT supplier_id) AS suppliers,
       count(*) AS listings, 100e0 * count(*) / any_value(total_listings) AS category_share_pct,
       any_value(median_price_inr) AS category_median_inr
FROM stored_products p JOIN stored_suppliers s USING (supplier_id)
JOIN category_summary c ON c.category_label IS NOT DISTINCT FROM p.category_label
GROUP BY p.category_label, s.region
