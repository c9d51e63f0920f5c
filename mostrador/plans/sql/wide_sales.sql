-- The enriched sales, with money still decimal.
SELECT s.juego_id, s.plataforma, s.cliente_id, venta_id, fecha, precio, cantidad, metodo_pago, vendedor, mes, anio,
       trimestre, total, nombre, edad, genero, distrito, nivel_membresia, titulo, categoria, desarrollador,
       anio_lanzamiento, tags, puntuacion_promedio, total_resenas, total_votos_util
FROM exact_sales s
LEFT JOIN customers_clean c ON c.cliente_id = s.cliente_id
LEFT JOIN listings l ON l.juego_id = s.juego_id AND l.plataforma = s.plataforma
LEFT JOIN game_ratings r ON r.juego_id = s.juego_id
