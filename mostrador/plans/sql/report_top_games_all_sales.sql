SELECT juego_id, titulo, categoria, sum(cantidad)::BIGINT AS total_unidades, sum(total)::DOUBLE AS ingresos_total
FROM wide_sales
GROUP BY ALL
ORDER BY total_unidades DESC, ingresos_total DESC, juego_id, titulo, categoria
LIMIT 10
