-- Landed pet files that are not valid JSON or hold no array of pet objects.
SELECT file_name, fetched_at,
    CASE WHEN NOT json_valid(body) THEN 'invalid_json' ELSE 'no_pets_array' END AS reason
FROM pet_docs
WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT' OR json_type(body, '$.pets') IS DISTINCT FROM 'ARRAY'
   OR list_bool_or(list_transform(json_extract(body, '$.pets[*]'), lambda x: json_type(x) <> 'OBJECT'))
