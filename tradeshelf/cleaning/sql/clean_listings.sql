-- The whole feed as one enriched, clean batch.
-- uses: clean_batch, enrichment_columns
SELECT * EXCLUDE (run_id, scraped_at) FROM clean_batch JOIN enrichment_columns USING (seq, id)
