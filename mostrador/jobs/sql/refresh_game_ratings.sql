WITH changes AS (
    SELECT resena_id, juego_id, puntuacion, util_votos
    FROM ingest_reviews_json
    JOIN entregas USING (entrega_id)
    WHERE resena_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY resena_id ORDER BY recibido DESC, entrega_id DESC, posicion DESC) = 1
),
reviews AS (
    SELECT * FROM changes
    UNION ALL
    SELECT resena_id, juego_id, puntuacion, util_votos FROM resenas ANTI JOIN changes USING (resena_id)
)
SELECT juego_id,
       sign(sum(puntuacion))
           * ((abs(sum(puntuacion) * 200)::HUGEINT + count(puntuacion)) // nullif(2 * count(puntuacion), 0)) / 100
           AS puntuacion_promedio,
       count(resena_id) AS total_resenas,
       sum(util_votos)::BIGINT AS total_votos_util
FROM reviews
GROUP BY juego_id
