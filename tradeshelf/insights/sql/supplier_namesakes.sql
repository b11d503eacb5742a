-- Supplier names used in several cities.
-- uses: clean_batch
WITH located AS (
    SELECT supplier, lower(city) AS town, first_value(town) OVER (PARTITION BY supplier ORDER BY seq) AS first_city
    FROM clean_batch WHERE supplier <> '' AND city <> ''
)
SELECT supplier, count(*) AS listings, count(DISTINCT town) AS cities, first_city,
       count(*) FILTER (town <> first_city) AS listings_elsewhere
FROM located GROUP BY supplier, first_city HAVING cities > 1
