WITH occurrences (fuente, clave, plataforma, whole_row) AS (
    SELECT 'ventas', venta_id, NULL::VARCHAR, to_json(t) FROM ventas t
    UNION ALL SELECT 'clientes', cliente_id, NULL, to_json(t) FROM clientes t
    UNION ALL SELECT 'catalogo_juegos', juego_id, NULL, to_json(t) FROM catalogo_juegos t
    UNION ALL SELECT 'resenas', resena_id, NULL, to_json(t) FROM resenas t
    UNION ALL
    SELECT 'catalogo_plataformas', juego_id, unnest([p FOR p IN plataformas IF p IS NOT NULL]), to_json(t)
    FROM catalogo_juegos t
)
SELECT fuente, clave, plataforma, count(*) AS filas, count(DISTINCT whole_row) AS variantes
FROM occurrences
WHERE clave IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
