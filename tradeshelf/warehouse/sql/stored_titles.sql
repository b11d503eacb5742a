-- The stored products' titles in the place of records.
SELECT id AS seq, title FROM stored_products
