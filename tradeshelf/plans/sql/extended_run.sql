-- What becomes of each clean listing when customs codes are looked up and price anomalies held back.
-- uses: clean_listings, upsert_products
SELECT id, if(c.price_anomaly, 'held', 'passed') AS outcome,
       CASE c.category WHEN 'industrial-machinery' THEN '8479' WHEN 'electronics-components' THEN '8542'
            WHEN 'textile-fabric' THEN '5208' WHEN 'agriculture-equipment' THEN '8432'
            WHEN 'construction-materials' THEN '6810' END AS hsn_code,
       c.price, c.price_usd, c.quality_score, if(c.price_anomaly, s.price, u.price) AS warehouse_price,
       if(c.price_anomaly, s.ingested_at, u.ingested_at) AS ingested_at
FROM clean_listings c LEFT JOIN stored_products s USING (id) LEFT JOIN upsert_products u USING (id)
