SELECT juego_id, titulo, categoria,
       sum(cantidad)::BIGINT AS total_unidades,
       count(venta_id) AS num_transacciones,
       sum(total)::DOUBLE AS ingresos_total,
       round(avg(puntuacion_promedio), 2) AS rating_promedio
FROM wide_sales
WHERE titulo IS NOT NULL
GROUP BY ALL
ORDER BY total_unidades DESC, ingresos_total DESC, juego_id
LIMIT 10
