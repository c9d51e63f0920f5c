SELECT entrega_id, posicion,
       any_value(words) FILTER (campo = 'resena_id') AS resena_id,
       any_value(words) FILTER (campo = 'juego_id') AS juego_id,
       any_value(words) FILTER (campo = 'cliente_id') AS cliente_id,
       any_value(whole) FILTER (campo = 'puntuacion') AS puntuacion,
       any_value(words) FILTER (campo = 'titulo') AS titulo,
       any_value(words) FILTER (campo = 'comentario') AS comentario,
       any_value(words) FILTER (campo = 'fecha') AS fecha,
       any_value(whole) FILTER (campo = 'util_votos') AS util_votos,
       any_value(flag) FILTER (campo = 'verificada') AS verificada
FROM json_fields
WHERE fuente = 'resenas'
GROUP BY entrega_id, posicion
