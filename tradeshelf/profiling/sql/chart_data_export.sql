-- The number of rows behind each chart.
-- uses: category_counts, log_price_histogram, price_bucket_crosstab, top_cities, region_share
-- uses: rating_histogram, response_box_stats, key_null_profile, quality_histogram, price_rating_points
-- uses: top_title_keywords, maturity_counts, usd_by_category
SELECT 1 AS chart_no, 'category_counts' AS dataset, count(*) AS row_count FROM category_counts
UNION ALL SELECT 2, 'log_price_histogram', count(*) FROM log_price_histogram
UNION ALL SELECT 3, 'price_bucket_crosstab', count(*) FROM price_bucket_crosstab
UNION ALL SELECT 4, 'top_cities', count(*) FROM top_cities
UNION ALL SELECT 5, 'region_share', count(*) FROM region_share
UNION ALL SELECT 6, 'rating_histogram', count(*) FROM rating_histogram
UNION ALL SELECT 7, 'response_box_stats', count(*) FROM response_box_stats
UNION ALL SELECT 8, 'key_null_profile', count(*) FROM key_null_profile
UNION ALL SELECT 9, 'quality_histogram', count(*) FROM quality_histogram
UNION ALL SELECT 10, 'price_rating_points', count(*) FROM price_rating_points
UNION ALL SELECT 11, 'top_title_keywords', count(*) FROM top_title_keywords WHERE place <= 20
UNION ALL SELECT 12, 'maturity_counts', count(*) FROM maturity_counts
UNION ALL SELECT 13, 'usd_by_category', count(*) FROM usd_by_category
