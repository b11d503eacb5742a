-- The stored products with NaN read as null.
SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(price_usd), NULL, price_usd) AS price_usd,
    if(isnan(quality_score), NULL, quality_score) AS quality_score
)
FROM stored_products
