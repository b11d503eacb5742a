-- Every numeric cell of the report.
-- uses: dataset_overview, null_profile, price_describe, price_by_category, usd_by_category, region_share
-- uses: top_cities, top_title_keywords, quality_describe
WITH report_rows AS (
    SELECT 'dataset_overview' AS section, '' AS item, to_json(t) AS cells FROM dataset_overview t
    UNION ALL SELECT 'null_profile', column_name, to_json(t) FROM null_profile t
    UNION ALL SELECT 'price_describe', '', to_json(t) FROM price_describe t
    UNION ALL SELECT 'price_by_category', category_label, to_json(t) FROM price_by_category t
    UNION ALL SELECT 'usd_by_category', category_label, to_json(t) FROM usd_by_category t
    UNION ALL SELECT 'region_share', region, to_json(t) FROM region_share t
    UNION ALL SELECT 'top_cities', city, to_json(t) FROM top_cities t
    UNION ALL SELECT 'top_title_keywords', token, to_json(t) FROM top_title_keywords t
    UNION ALL SELECT 'quality_describe', '', to_json(t) FROM quality_describe t
)
SELECT section, item, measure, TRY_CAST(cells ->> measure AS DOUBLE) AS value
FROM (SELECT *, unnest(json_keys(cells)) AS measure FROM report_rows)
WHERE json_type(cells, measure) <> 'VARCHAR'
