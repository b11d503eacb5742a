-- The whole feed as one clean batch, without enrichment.
-- uses: clean_records
SELECT * FROM clean_records QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
