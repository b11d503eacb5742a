-- The products after a load that adds and refreshes no enrichment column.
-- uses: upsert_products
SELECT id, m.price, s.price_usd, s.price_eur, s.related_keywords, s.country_region, s.country_subregion,
       m.quality_score, m.ingested_at
FROM upsert_products m LEFT JOIN stored_products s USING (id)
