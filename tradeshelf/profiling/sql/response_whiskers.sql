-- Every finite response rate with its category's quartiles and whiskers.
-- uses: clean_batch
WITH rates AS (
    SELECT category_label, response_rate_pct AS rate, quantile_cont(rate, 0.25) OVER same_label AS q1,
           quantile_cont(rate, 0.5) OVER same_label AS median, quantile_cont(rate, 0.75) OVER same_label AS q3
    FROM clean_batch WHERE category_label IS NOT NULL AND isfinite(response_rate_pct)
    WINDOW same_label AS (PARTITION BY category_label)
)
SELECT *, least(q1, min(rate) FILTER (rate >= q1 - 1.5 * (q3 - q1)) OVER category_rates) AS whisker_low,
       greatest(q3, max(rate) FILTER (rate <= q3 + 1.5 * (q3 - q1)) OVER category_rates) AS whisker_high
FROM rates WINDOW category_rates AS (PARTITION BY category_label)
