-- The feed's suppliers after a trip through Parquet, which changes nothing.
-- uses: supplier_dimension
SELECT * FROM supplier_dimension
