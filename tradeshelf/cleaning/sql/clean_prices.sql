-- Every record's repaired price.
WITH parsed AS (
    SELECT seq, currency, if(isnan(price), NULL, price) AS given,
           TRY_CAST(regexp_extract(translate(price_raw, ', ', ''), '[0-9]+(\.[0-9]+)?') AS DOUBLE) AS parsed_price
    FROM raw_listings
), checked AS (
    SELECT *, coalesce(given, parsed_price) AS candidate,
           coalesce(candidate < 1 OR candidate > 50000000, false) AS price_anomaly,
           if(price_anomaly, NULL, candidate) AS price
    FROM parsed
)
SELECT seq, parsed_price, price, price_anomaly,
       CASE WHEN price < 1e3 THEN '<1K' WHEN price < 1e4 THEN '1K–10K' WHEN price < 1e5 THEN '10K–1L'
            WHEN price < 1e6 THEN '1L–10L' WHEN price >= 1e6 THEN '>10L' END AS price_bucket,
       coalesce(currency, 'INR') AS currency
FROM checked
