-- The one catalogue row that counts for each game.
SELECT *
FROM catalogo_juegos
WHERE juego_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY juego_id
    ORDER BY titulo, categoria, precio_base, desarrollador, publicador, anio_lanzamiento, pegi, descripcion,
             plataformas, tags
) = 1
