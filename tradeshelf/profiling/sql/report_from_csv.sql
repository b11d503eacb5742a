-- Every numeric cell of the report over the rows that read back from the CSV.
-- uses: profile_report
-- given: clean_listings = csv_export, clean_batch = unenriched_csv_rows
SELECT * FROM profile_report
