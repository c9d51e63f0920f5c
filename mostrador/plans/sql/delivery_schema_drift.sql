WITH present AS (
    SELECT entrega_id, fuente, recibido, unnest([coalesce(name, '') FOR name IN header]) AS campo FROM csv_records
    UNION
    SELECT entrega_id, fuente, recibido, campo FROM json_fields
),
expected AS (
    SELECT 'ventas' AS fuente, column_name AS campo FROM (DESCRIBE ventas)
    UNION ALL SELECT 'clientes', column_name FROM (DESCRIBE clientes)
    UNION ALL SELECT 'catalogo_juegos', column_name FROM (DESCRIBE catalogo_juegos)
    UNION ALL SELECT 'resenas', column_name FROM (DESCRIBE resenas)
),
wanted AS (SELECT DISTINCT entrega_id, fuente, recibido, expected.campo FROM present JOIN expected USING (fuente)),
changes AS (
    SELECT *, 'nuevo' AS cambio FROM (SELECT * FROM present WHERE campo IS NOT NULL EXCEPT SELECT * FROM wanted)
    UNION ALL
    SELECT *, 'ausente' FROM (SELECT * FROM wanted EXCEPT SELECT * FROM present)
)
SELECT fuente, campo, cambio, count(*) AS archivos, min(recibido) AS primera, max(recibido) AS ultima
FROM changes
GROUP BY ALL
