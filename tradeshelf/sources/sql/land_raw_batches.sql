-- The feed after a trip through JSON, which has only finite numbers.
SELECT * REPLACE (
    if(isfinite(price), price, NULL) AS price,
    if(isfinite(rating), rating, NULL) AS rating,
    if(isfinite(response_rate_pct), response_rate_pct, NULL) AS response_rate_pct
)
FROM raw_listings
