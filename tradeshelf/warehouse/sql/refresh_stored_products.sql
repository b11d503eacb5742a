-- The stored products with their stale and missing columns repaired.
-- uses: fx_rates_from_json, country_from_json, stale_price_columns, stored_title_keywords
WITH rates AS (
    SELECT coalesce(arg_max(usd_rate, run_id) FILTER (NOT usd_fallback), 0.012) AS usd,
           coalesce(arg_max(eur_rate, run_id) FILTER (NOT eur_fallback), 0.011) AS eur
    FROM fx_rates_from_json
), country AS (
    SELECT * FROM (SELECT run_id, region, subregion FROM country_from_json UNION ALL SELECT NULL, 'Asia', 'Southern Asia')
    ORDER BY run_id DESC NULLS LAST LIMIT 1
)
SELECT p.* REPLACE (
    if(isfinite(p.price), printf('%.2f', p.price * (SELECT usd FROM rates))::DOUBLE, NULL) AS price_usd,
    if(isfinite(p.price), printf('%.2f', p.price * (SELECT eur FROM rates))::DOUBLE, NULL) AS price_eur,
    if(stale_bucket, due_bucket, p.price_bucket) AS price_bucket,
    if(stale_flag, false, price_anomaly) AS price_anomaly,
    if(p.related_keywords <> '', p.related_keywords, k.related_keywords) AS related_keywords,
    coalesce(country_region, (SELECT region FROM country)) AS country_region,
    coalesce(country_subregion, (SELECT subregion FROM country)) AS country_subregion
)
FROM stored_products p JOIN stored_title_keywords k USING (id) LEFT JOIN stale_price_columns USING (id)
