SELECT venta_id, s.juego_id, s.fecha, total, count(puntuacion) AS resenas_previas, avg(puntuacion) AS puntuacion_previa
FROM sales_clean s
LEFT JOIN dated_reviews r ON r.juego_id = s.juego_id AND r.fecha < s.fecha
GROUP BY ALL
