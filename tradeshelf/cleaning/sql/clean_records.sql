-- Every record cleaned and scored, repeats included.
-- uses: clean_prices, label_and_locate, grade_supplier_signals
SELECT r.* REPLACE (p.price AS price, p.currency AS currency, l.city AS city, l.state AS state,
                    l.location AS location, g.rating AS rating, g.response_rate_pct AS response_rate_pct),
       'v2' AS schema_version, price_anomaly, category_label, l.region, price_bucket, response_tier,
       supplier_maturity,
       20e0 * (1 + (p.price IS NOT NULL)::INT + (supplier IS NOT NULL)::INT + (g.rating IS NOT NULL)::INT
                 + (g.response_rate_pct IS NOT NULL)::INT) AS quality_score
FROM raw_listings r
-- With plain equality DuckDB would allocate every column over the whole sparse range of seq.
JOIN clean_prices p ON p.seq IS NOT DISTINCT FROM r.seq
JOIN label_and_locate l ON l.seq IS NOT DISTINCT FROM r.seq
JOIN grade_supplier_signals g ON g.seq IS NOT DISTINCT FROM r.seq
