-- The record that each delivered file keeps of each id, numbered in the order in which the files take effect.
-- uses: read_landed_files, clean_landed_files
SELECT row_number() OVER (ORDER BY run_id, file_id, record_no) AS seq, run_id, r.*, c.quality_score AS file_score
FROM read_landed_files r JOIN clean_landed_files c USING (file_id, record_no) JOIN landed_files USING (file_id)
