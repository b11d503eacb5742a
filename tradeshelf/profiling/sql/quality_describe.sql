-- The distribution of completeness scores, and the number of price anomalies.
-- uses: clean_batch
SELECT n, round_even(COLUMNS(* EXCLUDE (n, price_anomalies)) * 10, 0) / 10, price_anomalies
FROM (
    SELECT count(*) AS n, avg(quality_score) AS mean, stddev_samp(quality_score) AS std, min(quality_score) AS min,
           quantile_cont(quality_score, 0.25) AS p25, quantile_cont(quality_score, 0.5) AS p50,
           quantile_cont(quality_score, 0.75) AS p75, max(quality_score) AS max,
           count(*) FILTER (price_anomaly) AS price_anomalies
    FROM clean_batch
)
