-- The records of all three sources.
-- uses: records_to_clean, read_landed_files, cards_to_listings
SELECT 'table' AS feed, seq AS origin_id, 1 AS record_no, * EXCLUDE (seq, run_id, scraped_at) FROM records_to_clean
UNION ALL BY NAME
SELECT 'file' AS feed, file_id AS origin_id, * EXCLUDE (file_id) FROM read_landed_files
UNION ALL BY NAME
SELECT 'page' AS feed, fetch_id AS origin_id, card_no AS record_no, * EXCLUDE (fetch_id, card_no)
FROM cards_to_listings
