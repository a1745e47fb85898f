-- One row per pet of every valid landed pet list.
WITH valid AS (
    SELECT body FROM pet_docs
    WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.pets') = 'ARRAY'
      AND NOT list_bool_or(list_transform(json_extract(body, '$.pets[*]'), lambda x: json_type(x) <> 'OBJECT'))
),
pets AS (
    SELECT CASE WHEN json_type(p, '$.name') <> 'NULL' THEN json_extract_string(p, '$.name') END AS name,
        CASE WHEN json_type(p, '$.species') <> 'NULL' THEN json_extract_string(p, '$.species') END AS species,
        CAST(json_extract(p, '$.favFoods') AS VARCHAR) AS favFoods,
        TRY_CAST(json_extract(p, '$.birthYear') AS INTEGER) AS birthyear,
        CASE WHEN json_type(p, '$.photo') <> 'NULL' THEN json_extract_string(p, '$.photo') END AS photo
    FROM valid, unnest(json_extract(body, '$.pets[*]')) AS u(p)
)
SELECT * FROM pets
