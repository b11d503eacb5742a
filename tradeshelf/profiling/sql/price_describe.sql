-- The distribution of clean prices.
-- uses: clean_batch
SELECT n, round_even(COLUMNS(* EXCLUDE (n)) * 100, 0) / 100
FROM (
    SELECT count(price) AS n, avg(price) AS mean, stddev_samp(price) AS std, min(price) AS min,
           quantile_cont(price, 0.1) AS p10, quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
           quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.9) AS p90, max(price) AS max
    FROM clean_batch
)
