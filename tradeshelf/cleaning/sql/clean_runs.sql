-- Each run as its own clean batch, without enrichment.
-- uses: clean_records
SELECT * FROM clean_records QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY seq) = 1
