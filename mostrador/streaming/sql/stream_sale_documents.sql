SELECT venta_id, fecha::VARCHAR AS fecha, mes, anio, quarter(ts)::INTEGER AS trimestre, cliente_id, nombre, edad,
       genero, distrito, nivel_membresia, juego_id, titulo, categoria, plataforma, precio::DOUBLE AS precio, cantidad,
       total::DOUBLE AS total, metodo_pago, vendedor, puntuacion_promedio, total_resenas
FROM till_sales
LEFT JOIN customers_clean USING (cliente_id)
LEFT JOIN listings USING (juego_id, plataforma)
LEFT JOIN game_ratings USING (juego_id)
