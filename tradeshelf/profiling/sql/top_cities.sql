-- The 15 cities with the most listings.
-- uses: clean_batch
SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INT AS place, city, count(*) AS listings
FROM clean_batch WHERE city <> '' GROUP BY city QUALIFY place <= 15
