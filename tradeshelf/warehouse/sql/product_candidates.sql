-- Every loadable record in the shape of a product, under its seq and without a load time.
-- uses: clean_records, enrichment_columns, listing_dates
SELECT seq, id, title, category, category_label, price, price_usd, price_eur, price_raw, price_bucket,
       price_anomaly, currency, unit, moq, left(md5(supplier), 14) AS supplier_id, location, city, state, region,
       rating, response_rate_pct, response_tier, related_keywords, country_region, country_subregion,
       certification, listed_on AS listed_date, url, source, quality_score, schema_version
FROM clean_records JOIN enrichment_columns USING (seq, id) LEFT JOIN listing_dates USING (listed_date)
WHERE title IS NOT NULL AND supplier IS NOT NULL
