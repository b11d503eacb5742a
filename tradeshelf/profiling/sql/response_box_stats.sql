-- Box-plot figures of response rates per category.
-- uses: response_whiskers
SELECT category_label, count(*) AS n, q1, median, q3, whisker_low, whisker_high,
       count(*) FILTER (rate < whisker_low) AS outliers_low, count(*) FILTER (rate > whisker_high) AS outliers_high
FROM response_whiskers GROUP BY ALL
