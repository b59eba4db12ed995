-- The fields of every registered schema, in wire order; a union has two types.
SELECT schema_id, place, field ->> 'name' AS field_name, field -> 'type' AS declared,
       if(json_type(declared) = 'ARRAY', declared ->> '$[*]', [declared ->> '$']) AS types
FROM (
    SELECT schema_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
    FROM (SELECT schema_id, json_extract(schema_json, '$.fields[*]') AS fields FROM writer_schemas)
)
