-- Every record with its enrichment.
-- uses: records_to_clean, enrichment_columns
SELECT * EXCLUDE (scraped_at) FROM records_to_clean JOIN enrichment_columns USING (seq, id)
