WITH rules (place, campo, required) AS (
    VALUES (1, 'juego_id', true), (2, 'titulo', true), (3, 'categoria', true), (4, 'plataformas', false),
           (5, 'precio_base', true), (6, 'pegi', false)
),
checked AS (
    SELECT entrega_id, posicion, juego_id, place,
           CASE campo
               WHEN 'plataformas' THEN kind = 'ARRAY'
               WHEN 'precio_base' THEN amount IS NOT NULL
               WHEN 'pegi' THEN try_cast(whole AS INTEGER) IS NOT NULL
               ELSE kind = 'VARCHAR'
           END AS fits,
           CASE WHEN fuente IS NULL THEN CASE WHEN required THEN 'falta:' END
                WHEN fits IS NOT TRUE THEN 'tipo:' END || campo AS motivo
    FROM (SELECT entrega_id, posicion, juego_id, rules.* FROM ingest_catalog_json, rules)
    LEFT JOIN json_fields USING (entrega_id, posicion, campo)
)
SELECT entrega_id, posicion, juego_id, count(motivo) = 0 AS valido,
       coalesce(list(motivo ORDER BY place) FILTER (motivo IS NOT NULL), []) AS motivos
FROM checked
GROUP BY entrega_id, posicion, juego_id
