-- The five columns that enrichment adds to every record.
-- uses: convert_currency, attach_related_keywords, country_from_json
SELECT seq, id, price_usd, price_eur, related_keywords,
       if(c.run_id IS NULL, 'Asia', c.region) AS country_region,
       if(c.run_id IS NULL, 'Southern Asia', c.subregion) AS country_subregion
FROM raw_listings r
JOIN convert_currency USING (seq) JOIN attach_related_keywords USING (seq)
LEFT JOIN country_from_json c ON c.run_id = r.run_id
