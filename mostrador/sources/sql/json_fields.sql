-- One row per field of each delivered object, with its value in the column of its JSON type.
WITH objects AS (
    SELECT * EXCLUDE (objects), unnest(objects) AS item, generate_subscripts(objects, 1)::INTEGER AS posicion
    FROM json_files
),
named AS (SELECT *, unnest(list_append(json_keys(item), NULL)) AS campo FROM objects),
fields AS (SELECT * EXCLUDE (item), json_extract(item, '/' || campo) AS value, json_type(value) AS kind FROM named)
SELECT entrega_id, fuente, recibido, posicion, campo, kind,
       CASE WHEN kind = 'VARCHAR' THEN value ->> '$' END AS words,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(value AS BIGINT) END AS whole,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN value::DOUBLE END AS amount,
       CASE WHEN kind = 'BOOLEAN' THEN value::BOOLEAN END AS flag,
       CASE WHEN kind = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(value, '$[*]'))
            THEN value::VARCHAR[] END AS texts
FROM fields
