-- The unrounded percent of missing values in each column of the clean batch.
-- uses: clean_listings
UNPIVOT (SELECT (count(*) - count(COLUMNS(* EXCLUDE (seq)))) * 100e0 / nullif(count(*), 0) FROM clean_listings)
ON COLUMNS(*) INTO NAME column_name VALUE share
