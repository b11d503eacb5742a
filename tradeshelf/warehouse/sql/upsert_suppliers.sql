-- The stored suppliers merged with those of the feed.
-- uses: supplier_dimension
SELECT s.* REPLACE (
    coalesce(b.rating, s.rating) AS rating,
    coalesce(b.response_rate_pct, s.response_rate_pct) AS response_rate_pct,
    coalesce(b.last_seen, s.last_seen) AS last_seen
)
FROM stored_suppliers s LEFT JOIN supplier_dimension b USING (supplier_id)
UNION ALL BY NAME
SELECT * FROM supplier_dimension ANTI JOIN stored_suppliers USING (supplier_id)
