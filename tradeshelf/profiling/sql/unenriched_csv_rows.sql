-- The rows that read back from the CSV, without the columns of enrichment.
-- uses: csv_export
SELECT * EXCLUDE (price_usd, price_eur, related_keywords, country_region, country_subregion) FROM csv_export
