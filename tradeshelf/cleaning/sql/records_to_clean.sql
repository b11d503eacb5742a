-- The feed with NaN read as null.
SELECT * REPLACE (
    if(isnan(price), NULL, price) AS price,
    if(isnan(rating), NULL, rating) AS rating,
    if(isnan(response_rate_pct), NULL, response_rate_pct) AS response_rate_pct
)
FROM raw_listings
