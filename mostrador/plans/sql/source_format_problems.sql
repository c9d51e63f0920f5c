WITH written_dates AS (
    SELECT 'ventas' AS fuente, fecha FROM ventas
    UNION ALL SELECT 'resenas', fecha FROM resenas
    UNION ALL SELECT 'clientes', fecha_registro::VARCHAR FROM clientes
),
prices AS (
    SELECT 'ventas' AS fuente, precio FROM ventas
    UNION ALL SELECT 'catalogo_juegos', precio_base FROM catalogo_juegos
),
written_texts (fuente, texto) AS (
    SELECT 'ventas', concat(venta_id, fecha, cliente_id, juego_id, plataforma, metodo_pago, vendedor) FROM ventas
    UNION ALL SELECT 'clientes', concat(cliente_id, nombre, genero, distrito, nivel_membresia) FROM clientes
    UNION ALL SELECT 'resenas', concat(resena_id, juego_id, cliente_id, titulo, comentario, fecha) FROM resenas
    UNION ALL
    SELECT 'catalogo_juegos', concat(juego_id, titulo, categoria, desarrollador, publicador, descripcion)
    FROM catalogo_juegos
),
dates AS (
    SELECT fuente, fecha, regexp_full_match(fecha, '\d\d/\d\d/\d{4}') AS regional,
           CASE WHEN regional THEN fecha[7:10] || '-' || fecha[4:5] || '-' || fecha[1:2] ELSE fecha END AS iso
    FROM written_dates
),
faults (fuente, motivo) AS (
    SELECT fuente,
           CASE WHEN fecha IS NULL THEN 'fecha_nula'
                WHEN NOT regexp_full_match(iso, '\d{4}-\d\d-\d\d') OR iso < '0001' THEN 'fecha_ilegible'
                WHEN try_cast(iso AS DATE) IS NULL THEN 'fecha_imposible'
                WHEN regional THEN 'fecha_regional' END
    FROM dates
    UNION ALL SELECT fuente, 'precio_nulo' FROM prices WHERE precio IS NULL
    UNION ALL SELECT fuente, 'precio_no_positivo' FROM prices WHERE precio <= 0
    UNION ALL SELECT fuente, 'texto_multilinea' FROM written_texts WHERE contains(texto, chr(10))
    UNION ALL
    SELECT 'logs_tienda',
           CASE WHEN regexp_matches(linea, '^\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\][ \t]') AND linea >= '[0001'
                     AND try_cast(linea[2:20] AS TIMESTAMP) IS NOT NULL THEN 'incompleta' ELSE 'sin_hora' END
    FROM logs_tienda ANTI JOIN parsed_log USING (num_linea)
    UNION ALL
    SELECT 'inventario', 'xml_mal_formado' FROM inventario WHERE NOT regexp_matches(contenido, '</inventario>\s*$')
)
SELECT fuente, motivo, count(*) AS filas
FROM faults
WHERE motivo IS NOT NULL
GROUP BY ALL
