-- The pairs of a writer schema and a reader schema that it resolves to.
SELECT w.schema_id, r.schema_id AS reader_id
FROM (SELECT *, count(*) OVER (PARTITION BY schema_id) AS width FROM schema_fields) r
JOIN schema_fields w USING (field_name)
WHERE w.types = r.types OR (r.types = ['double'] AND w.types IN (['int'], ['long'], ['float']))
GROUP BY w.schema_id, r.schema_id, r.width
HAVING count(*) = r.width
