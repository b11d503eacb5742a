-- The typed records of the readable delivered files.
-- uses: file_records
WITH fields AS (
    SELECT file_id, record_no, record, [
        if(regexp_full_match(given, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
           TRY_CAST(given AS DOUBLE), NULL)
        FOR given IN json_extract_string(record, ['price', 'rating', 'response_rate_pct', 'years_in_business'])
    ] AS numbers
    FROM file_records
)
SELECT file_id, record_no, record ->> 'id' AS id, record ->> 'title' AS title, record ->> 'category' AS category,
       record ->> 'price_raw' AS price_raw, numbers[1] AS price, record ->> 'currency' AS currency,
       record ->> 'unit' AS unit,
       if(json_type(record, 'moq') IN ('BIGINT', 'UBIGINT'), TRY_CAST(record ->> 'moq' AS INT), NULL) AS moq,
       record ->> 'supplier' AS supplier, record ->> 'city' AS city, record ->> 'state' AS state,
       record ->> 'location' AS location, numbers[2] AS rating, numbers[3] AS response_rate_pct,
       record ->> 'response_time' AS response_time, record ->> 'certification' AS certification,
       numbers[4] AS years_in_business, record ->> 'listed_date' AS listed_date, record ->> 'source' AS source,
       record ->> 'url' AS url
FROM fields
