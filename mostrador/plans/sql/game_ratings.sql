SELECT juego_id,
       sign(sum(puntuacion))
           * ((abs(sum(puntuacion) * 200)::HUGEINT + count(puntuacion)) // nullif(2 * count(puntuacion), 0)) / 100
           AS puntuacion_promedio,
       count(resena_id) AS total_resenas,
       sum(util_votos)::BIGINT AS total_votos_util
FROM resenas
GROUP BY juego_id
