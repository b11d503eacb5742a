-- Each supplier name with the busiest of the names that it reaches through spellings and shared addresses.
WITH RECURSIVE supplier_names AS (
    SELECT supplier, count(DISTINCT id) AS listings FROM raw_listings WHERE supplier <> '' GROUP BY supplier
), traits AS (
    SELECT supplier, 'url' AS kind, url AS trait FROM raw_listings WHERE supplier <> ''
    UNION
    SELECT supplier, 'spelling', lower(regexp_replace(supplier, '[^A-Za-z0-9]', '', 'g')) FROM supplier_names
), links AS (
    SELECT DISTINCT a.supplier AS reached, b.supplier AS neighbour
    FROM traits a JOIN traits b USING (kind, trait) WHERE trait <> ''
), reach AS (
    SELECT supplier, listings, supplier AS reached FROM supplier_names
    UNION
    SELECT supplier, listings, neighbour FROM reach JOIN links USING (reached)
)
SELECT r.supplier, r.listings, first(reached ORDER BY n.listings DESC, reached) AS main_name, count(*) AS group_size
FROM reach r JOIN supplier_names n ON n.supplier = r.reached
GROUP BY r.supplier, r.listings
