WITH hits AS (
    SELECT juego_id, titulo, categoria,
           len(list_intersect(
               regexp_extract_all(strip_accents(lower(titulo)), '[\p{L}\p{N}]+'), ['dragon', 'sombra', 'orbita']
           ))::INTEGER AS coincidencias
    FROM valid_games
)
SELECT *, (SELECT coalesce(sum(cantidad), 0)::BIGINT FROM exact_sales s WHERE s.juego_id = hits.juego_id) AS unidades
FROM hits
WHERE coincidencias > 0
