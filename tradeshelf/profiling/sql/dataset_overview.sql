-- The size of the clean batch.
-- uses: clean_batch
SELECT count(*) AS records, 33 AS column_count, count(DISTINCT category_label) AS categories,
       count(DISTINCT supplier) AS suppliers, count(DISTINCT city) AS cities
FROM clean_batch
