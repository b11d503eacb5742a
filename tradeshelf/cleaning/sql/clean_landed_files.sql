-- Each delivered file cleaned as its own batch and scored on the keys that occur in it.
-- uses: file_records, read_landed_files, category_names, state_regions
WITH scored_fields AS (
    SELECT file_id, 2 + len(list_intersect(flatten(list(json_keys(record))),
                                           ['supplier', 'rating', 'response_rate_pct'])) AS fields
    FROM file_records GROUP BY file_id
), kept AS (
    SELECT * EXCLUDE (price, city, state),
           regexp_replace(ifnull(COLUMNS('^(city|state)$'), ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
           coalesce(price, TRY_CAST(regexp_extract(translate(price_raw, ', ', ''), '[0-9]+(\.[0-9]+)?') AS DOUBLE))
               AS candidate
    FROM read_landed_files
    QUALIFY row_number() OVER (PARTITION BY file_id, id ORDER BY record_no) = 1
), priced AS (
    SELECT *, if(candidate BETWEEN 1 AND 50000000, candidate, NULL) AS price FROM kept
)
SELECT file_id, record_no, id, price, candidate IS NOT NULL AND price IS NULL AS price_anomaly,
       CASE WHEN price < 1e3 THEN '<1K' WHEN price < 1e4 THEN '1K–10K' WHEN price < 1e5 THEN '10K–1L'
            WHEN price < 1e6 THEN '1L–10L' WHEN price >= 1e6 THEN '>10L' END AS price_bucket,
       coalesce(currency, 'INR') AS currency, coalesce(display_name, category) AS category_label, city,
       coalesce(region_name, 'Other') AS region,
       CASE WHEN rating < 1 THEN 1 WHEN rating > 5 THEN 5 ELSE rating END AS rating,
       CASE WHEN response_rate_pct < 0 THEN NULL WHEN response_rate_pct < 60 THEN 'Low'
            WHEN response_rate_pct < 80 THEN 'Medium' WHEN response_rate_pct < 95 THEN 'High'
            WHEN response_rate_pct < 101 THEN 'Excellent' END AS response_tier,
       CASE WHEN years_in_business > 15 THEN 'Veteran' WHEN years_in_business > 7 THEN 'Established'
            WHEN years_in_business > 3 THEN 'Growing' WHEN years_in_business > 0 THEN 'Startup'
       END AS supplier_maturity,
       round(100 * (1 + (price IS NOT NULL)::INT + (supplier IS NOT NULL)::INT + (rating IS NOT NULL)::INT
                      + (response_rate_pct IS NOT NULL)::INT) / fields, 1) AS quality_score
FROM priced JOIN scored_fields USING (file_id)
LEFT JOIN category_names USING (category) LEFT JOIN state_regions USING (state)
