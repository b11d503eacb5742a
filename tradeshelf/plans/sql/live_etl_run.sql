-- The products after loading the listings of the fetched pages.
-- uses: live_collect, successful_fetches, fx_rates_from_json, country_from_json, keywords_from_json
-- uses: category_names
WITH batch AS (
    SELECT l.*, run_id, if(price BETWEEN 1 AND 50000000, price, NULL) AS valid_price,
           array_to_string([word FOR word IN string_split(lower(title), ' ') IF length(word) > 3][1:2], ' ') AS phrase
    FROM live_collect l JOIN successful_fetches USING (fetch_id)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id, card_no) = 1
), facts AS (
    SELECT id, title, category, coalesce(display_name, category) AS category_label, valid_price AS price,
           printf('%.2f', b.price * coalesce(usd_rate, 0.012))::DOUBLE AS price_usd,
           printf('%.2f', b.price * coalesce(eur_rate, 0.011))::DOUBLE AS price_eur, price_raw,
           CASE WHEN valid_price < 1e3 THEN '<1K' WHEN valid_price < 1e4 THEN '1K–10K'
                WHEN valid_price < 1e5 THEN '10K–1L' WHEN valid_price < 1e6 THEN '1L–10L'
                WHEN valid_price >= 1e6 THEN '>10L' END AS price_bucket,
           b.price IS DISTINCT FROM valid_price AS price_anomaly, currency, left(md5(supplier), 14) AS supplier_id,
           location, '' AS city, '' AS state, 'Other' AS region,
           coalesce((SELECT string_agg(word, ', ' ORDER BY word_no) FROM keywords_from_json k
                     WHERE k.phrase = b.phrase), '') AS related_keywords,
           if(c.run_id IS NULL, 'Asia', c.region) AS country_region,
           if(c.run_id IS NULL, 'Southern Asia', c.subregion) AS country_subregion, url, source,
           if(valid_price IS NULL, 66.7, 100)::DOUBLE AS quality_score, 'v2' AS schema_version,
           TIMESTAMP '2026-08-01' AS ingested_at
    FROM batch b LEFT JOIN category_names USING (category) LEFT JOIN fx_rates_from_json USING (run_id)
    LEFT JOIN country_from_json c ON c.run_id = b.run_id
)
SELECT s.* REPLACE (
    coalesce(b.price, s.price) AS price,
    coalesce(b.price_usd, s.price_usd) AS price_usd,
    coalesce(b.quality_score, s.quality_score) AS quality_score,
    coalesce(b.ingested_at, s.ingested_at) AS ingested_at
)
FROM stored_products s LEFT JOIN facts b USING (id)
UNION ALL BY NAME
SELECT * FROM facts ANTI JOIN stored_products USING (id)
