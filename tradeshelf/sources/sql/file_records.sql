-- The JSON records of the delivered files that are wholly an array of objects.
WITH files AS (
    SELECT file_id, if(json_valid(payload), payload, NULL)::JSON -> '$[*]' AS records FROM landed_files
)
SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM files WHERE list_bool_and([json_type(item) = 'OBJECT' FOR item IN records])
