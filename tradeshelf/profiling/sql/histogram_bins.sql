-- The bins of the three histograms: log prices per category, ratings and scores.
-- uses: clean_batch
WITH charted AS (
    SELECT 'price' AS chart, category_label AS panel, 25 AS bins, log10(price + 1) AS x FROM clean_batch
    UNION ALL SELECT 'rating', '', 20, rating FROM clean_batch
    UNION ALL SELECT 'score', '', 20, quality_score FROM clean_batch
), ranges AS (
    SELECT chart, panel, bins, avg(x) AS mean, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
           (max(x) + margin - low) / bins AS width
    FROM charted WHERE x IS NOT NULL AND panel IS NOT NULL GROUP BY chart, panel, bins
), edges AS (
    SELECT *, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM ranges)
)
SELECT chart, panel, bin_no, bin_low, bin_high, mean,
       count(*) FILTER (x >= bin_low AND (x < bin_high OR bin_no = bins - 1)) AS listings
FROM edges JOIN charted USING (chart, panel, bins) GROUP BY ALL
