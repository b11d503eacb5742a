-- Every record's lookup phrase.
SELECT seq, nullif(array_to_string(
    [word FOR word IN regexp_split_to_array(lower(title), '[\pZ\t-\r\x85]+') IF length(word) > 3][1:2], ' '
), '') AS phrase
FROM raw_listings
