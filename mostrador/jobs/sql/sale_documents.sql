SELECT venta_id, fecha::VARCHAR AS fecha, mes, anio, trimestre, cliente_id, nombre, edad, genero, distrito,
       nivel_membresia, juego_id, titulo, categoria, plataforma, precio, cantidad, total, metodo_pago, vendedor,
       puntuacion_promedio, total_resenas
FROM etl_enriched_sales
