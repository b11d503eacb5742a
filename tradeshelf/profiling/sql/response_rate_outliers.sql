-- The response rates beyond the whiskers.
-- uses: response_whiskers
SELECT category_label, if(rate < whisker_low, 'low', 'high') AS side, rate AS value, count(*) AS n
FROM response_whiskers WHERE rate NOT BETWEEN whisker_low AND whisker_high GROUP BY ALL
