-- The stored products merged with those of the feed.
-- uses: product_fact
SELECT s.* REPLACE (
    coalesce(b.price, s.price) AS price,
    coalesce(b.price_usd, s.price_usd) AS price_usd,
    coalesce(b.quality_score, s.quality_score) AS quality_score,
    coalesce(b.ingested_at, s.ingested_at) AS ingested_at
)
FROM stored_products s LEFT JOIN product_fact b USING (id)
UNION ALL BY NAME
SELECT * FROM product_fact ANTI JOIN stored_products USING (id)
