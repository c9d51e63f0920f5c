WITH changes AS (
    SELECT g.* EXCLUDE (entrega_id, posicion), entrega_id
    FROM ingest_catalog_json g
    JOIN catalog_validation USING (entrega_id, posicion)
    JOIN entregas USING (entrega_id)
    WHERE valido
    QUALIFY row_number() OVER (PARTITION BY g.juego_id ORDER BY recibido DESC, entrega_id DESC, posicion DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT *, NULL FROM valid_games ANTI JOIN changes USING (juego_id)
