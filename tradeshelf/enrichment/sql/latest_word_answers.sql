-- The latest answer for each phrase that is a valid JSON array.
SELECT phrase, response_id, if(json_valid(payload), payload, NULL)::JSON AS answer
FROM keyword_responses
WHERE json_type(answer) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY response_id DESC) = 1
