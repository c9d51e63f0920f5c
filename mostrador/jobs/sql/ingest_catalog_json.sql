SELECT entrega_id, posicion,
       any_value(words) FILTER (campo = 'juego_id') AS juego_id,
       any_value(words) FILTER (campo = 'titulo') AS titulo,
       any_value(words) FILTER (campo = 'categoria') AS categoria,
       any_value(texts) FILTER (campo = 'plataformas') AS plataformas,
       any_value(amount) FILTER (campo = 'precio_base') AS precio_base,
       any_value(words) FILTER (campo = 'desarrollador') AS desarrollador,
       any_value(words) FILTER (campo = 'publicador') AS publicador,
       any_value(whole) FILTER (campo = 'anio_lanzamiento') AS anio_lanzamiento,
       any_value(whole) FILTER (campo = 'pegi') AS pegi,
       any_value(words) FILTER (campo = 'descripcion') AS descripcion,
       any_value(texts) FILTER (campo = 'tags') AS tags
FROM json_fields
WHERE fuente = 'catalogo_juegos'
GROUP BY entrega_id, posicion
