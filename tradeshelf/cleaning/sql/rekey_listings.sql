-- Every feed record under the key that a search page would give it.
SELECT seq,
       trim(regexp_replace(coalesce(title, ''), '[\pZ\t-\r\x85]+', ' ', 'g')) AS clean_title,
       trim(regexp_replace(coalesce(supplier, ''), '[\pZ\t-\r\x85]+', ' ', 'g')) AS clean_supplier,
       left(md5(clean_title || '|' || clean_supplier || '|' || coalesce(category, 'None')), 14) AS page_key
FROM raw_listings
