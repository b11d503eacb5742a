-- The first record of each listing id.
SELECT * FROM raw_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1
