-- The products after all loadable records are applied in order of seq.
-- uses: clean_records
WITH updates AS (
    SELECT id, title, category, price, quality_score, ingested_at, NULL AS seq FROM stored_products
    UNION ALL
    SELECT id, title, category, price, quality_score, scraped_at, seq
    FROM clean_records WHERE title IS NOT NULL AND supplier IS NOT NULL
)
SELECT id, first(title ORDER BY seq NULLS FIRST) AS title, first(category ORDER BY seq NULLS FIRST) AS category,
       last(price ORDER BY seq NULLS FIRST) FILTER (price IS NOT NULL) AS price,
       last(quality_score ORDER BY seq NULLS FIRST) AS quality_score,
       last(ingested_at ORDER BY seq NULLS FIRST) AS ingested_at
FROM updates GROUP BY id
