-- Products whose bucket or anomaly flag does not fit their price.
SELECT id, price, price_bucket,
       CASE WHEN isnan(price) THEN NULL WHEN price < 1e3 THEN '<1K' WHEN price < 1e4 THEN '1K–10K'
            WHEN price < 1e5 THEN '10K–1L' WHEN price < 1e6 THEN '1L–10L' WHEN price >= 1e6 THEN '>10L'
       END AS due_bucket,
       price_bucket IS DISTINCT FROM due_bucket AS stale_bucket,
       (price_anomaly AND NOT isnan(price) AND price BETWEEN 1 AND 50000000) IS TRUE AS stale_flag
FROM stored_products WHERE stale_bucket OR stale_flag
