-- The delivered JSON files that hold one array of objects.
SELECT entrega_id, fuente, recibido, objects
FROM (
    SELECT *, CASE WHEN json_valid(contenido) THEN contenido::JSON END AS document,
           json_extract(document, '$[*]') AS objects
    FROM entregas
    WHERE fuente IN ('catalogo_juegos', 'resenas')
)
WHERE json_type(document) = 'ARRAY'
  AND len([item FOR item IN objects IF json_type(item) = 'OBJECT']) = len(objects)
