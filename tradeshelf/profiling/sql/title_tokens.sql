-- Every counted word of the first record of each listing.
-- uses: first_records
SELECT * FROM (
    SELECT category, unnest(regexp_split_to_array(lower(title), '[^a-z0-9]+')) AS token FROM first_records
)
WHERE length(token) >= 3 AND token NOT IN ('the', 'and', 'for', 'with', 'from')
