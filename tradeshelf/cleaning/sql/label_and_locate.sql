-- Every record's category label, trimmed places and region.
-- uses: category_names, state_regions
WITH trimmed AS (
    SELECT seq, category,
           regexp_replace(ifnull(COLUMNS('^(city|state|location)$'), ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    FROM raw_listings
)
SELECT seq, coalesce(display_name, category) AS category_label, city, state, location,
       coalesce(region_name, 'Other') AS region
FROM trimmed LEFT JOIN category_names USING (category) LEFT JOIN state_regions USING (state)
