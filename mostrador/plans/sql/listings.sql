-- One row per game and platform, with money still decimal.
SELECT juego_id, titulo, categoria, unnest(list_distinct(plataformas)) AS plataforma, precio_base, desarrollador,
       anio_lanzamiento, pegi, tags
FROM catalog_entries
