-- The product rows of the feed as one batch.
-- uses: product_candidates, first_records
SELECT * EXCLUDE (seq), TIMESTAMP '2026-08-01' AS ingested_at
FROM product_candidates SEMI JOIN first_records USING (seq, id)
