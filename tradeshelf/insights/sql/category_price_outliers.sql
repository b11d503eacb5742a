-- Listings whose log price is beyond their category's fences.
-- uses: clean_batch
WITH priced AS (
    SELECT id, category, price, log10(price + 1) AS x FROM clean_batch WHERE price IS NOT NULL
), fences AS (
    SELECT category, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM priced GROUP BY category
)
SELECT id, category, price, if(x < low, 'low', 'high') AS side, if(x < low, low, high) AS log_fence
FROM priced JOIN fences USING (category) WHERE x NOT BETWEEN low AND high
