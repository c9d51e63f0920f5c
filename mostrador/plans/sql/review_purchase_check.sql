WITH checked AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM exact_sales s
               WHERE s.cliente_id = r.cliente_id AND s.juego_id = r.juego_id AND s.fecha <= r.fecha
           ) AS backed
    FROM dated_reviews r
    WHERE juego_id IS NOT NULL
)
SELECT juego_id, count(*) AS resenas, count(*) FILTER (verificada) AS marcadas, count(*) FILTER (backed) AS con_compra,
       count(*) FILTER (verificada AND NOT backed) AS marcadas_sin_compra,
       avg(puntuacion) FILTER (backed) AS puntuacion_compradores
FROM checked
GROUP BY juego_id
