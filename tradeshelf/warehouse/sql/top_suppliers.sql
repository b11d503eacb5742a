-- The ten suppliers with the most listings.
-- uses: supplier_ranking
SELECT (row_number() OVER (
           ORDER BY listing_count DESC, name, city, state, rating, response_rate_pct, years_in_business
       ))::INT AS place, *
FROM supplier_ranking QUALIFY place <= 10
